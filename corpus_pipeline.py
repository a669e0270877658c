"""Training-corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir), where
``docs`` has the columns of the documents table and ``sf_dir`` is the folder
of tables, and returns the documents that go on. The last returns the places
of all remaining text in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scholarlake.llm import decontamination, near_duplicates, packing, quality_classifier, secrets
from scholarlake.llm.storage import staged
from scholarlake.session import new_run_dir


def reject_faulty(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop abusive and junk documents."""
    return quality_classifier.drop_faulty(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, new_run_dir(spark, "near_duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials; all documents stay."""
    return secrets.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all remaining text in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, new_run_dir(spark, "packing"))


STAGES = [
    ("quality classifier", reject_faulty),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
