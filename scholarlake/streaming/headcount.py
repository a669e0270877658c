"""Live count of distinct enrolled researchers per event.

Enrolment pairs stream in (possibly repeated, before or after a restart).
Pairs naming a missing researcher or event are dropped by joins with the
static tables, repeats by streaming deduplication on the pair (its state is
one entry per distinct valid pair, kept in the checkpoint), and the count
per event is a streaming aggregation in complete mode. Each micro-batch
publishes the full table of counts as a new version, so a restart neither
loses nor double-counts pairs: the checkpoint holds both the dedup state
and the aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.schema import SCHEMAS
from scholarlake.sources.store import publish, read_current

VERSION_DIGITS = 12


def event_headcount_stream(spark: SparkSession, researcher: DataFrame, sci_event: DataFrame,
                           source: str, files_per_batch: int | None = None) -> DataFrame:
    """The streaming aggregate (event_id, event_name, enrolled_count)."""
    reader = spark.readStream.schema(SCHEMAS["researcher_event"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pairs = reader.parquet(source).select("researcher_id", "event_id")
    valid = (pairs.join(researcher.select("researcher_id"), "researcher_id", "left_semi")
             .join(sci_event.select("event_id", "event_name"), "event_id"))
    return (valid.dropDuplicates(["researcher_id", "event_id"])
            .groupBy("event_id", "event_name")
            .agg(F.count("*").alias("enrolled_count")))


def stream_event_headcount(spark: SparkSession, researcher: DataFrame, sci_event: DataFrame,
                           source: str, work: str, files_per_batch: int | None = None,
                           available_now: bool = True):
    """Start the headcount stream; each batch publishes ``work/outputs/headcount``."""
    counts = event_headcount_stream(spark, researcher, sci_event, source, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("event_id", "event_name",
                             F.col("enrolled_count").cast("long").alias("enrolled_count")),
                f"{work}/outputs", "headcount", f"{batch_id:0{VERSION_DIGITS}d}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def current_headcount(spark: SparkSession, work: str) -> DataFrame:
    return read_current(spark, f"{work}/outputs", "headcount")
