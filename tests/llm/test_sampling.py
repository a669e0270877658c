"""Samples are the rows with the smallest hashes, found without sorting the whole table."""

from pyspark.sql import functions as F

from scholarlake.llm.sampling import hashed_sample


def test_sample_holds_the_smallest_hashes(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    want = [r.doc_id for r in docs.orderBy(F.xxhash64("doc_id")).limit(200).collect()]
    assert [r.doc_id for r in hashed_sample(docs, 200).collect()] == want
    assert hashed_sample(docs, 6000).count() == 5000
    assert hashed_sample(docs.limit(0), 10).count() == 0


def test_rows_without_an_id_do_not_break_the_bound(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("t").alias("text"))
    assert hashed_sample(docs, 100).count() <= 100
