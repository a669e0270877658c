"""One function per job: (spark, folder of Parquet tables) to the job's result.

Jobs read whole tables and write files and intermediate tables to a fresh run
folder under the session's checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm import (
    chat,
    collocations,
    conversation_repair,
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    token_counts,
    token_files,
    warc,
)
from scholarlake.session import new_run_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe what the windows hold.

    Digests of all turns and of the text under the loss, both read back from
    the formatted windows, show that nothing was lost, repeated or altered.
    """
    read = chat.read_windows(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length(learnt).cast("long").alias("loss_chars"),
                       F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")


def write_token_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files, then read every document back from them."""
    parts = token_files.write_token_files(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
        new_run_dir(spark, "token_files"))
    return token_files.read_token_files(parts)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC records, then list the pages found in the archives."""
    archives = warc.write_archives(_table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    records = warc.read_archives(archives).where("gap_reason IS NULL")
    return records.select(warc.page_of("record_id").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type",
                          warc.page_of("refers_to").alias("refers_to"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and which exceed the context of 2048."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     _tokenizer("word_bpe_49k.json"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  _tokenizer("word_bpe_49k.json"), new_run_dir(spark, "packing"))


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret span of every document, with counts and a digest of the known patterns."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def of_kind(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Form and likeness to trusted text of every document; labelled good ones are trusted."""
    trusted = _table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return quality_rules.apply_quality_rules(_table(spark, folder, "documents"), trusted)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under near-duplicate links, and which one stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"),
                                           new_run_dir(spark, "near_duplicates"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and which items."""
    return decontamination.find_contamination(_table(spark, folder, "documents"),
                                              _table(spark, folder, "benchmark"))


def classify_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is abusive or junk, and whether it stays."""
    return quality_classifier.classify_quality(_table(spark, folder, "documents"),
                                               _table(spark, folder, "labels"))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, the edits that repair it and a digest of what they give."""
    repaired = conversation_repair.repair_conversations(conversations)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(turns, 256)).drop("turns")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses to an earlier one, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), new_run_dir(spark, "line_dedup"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words hold together most."""
    return collocations.find_collocations(_table(spark, folder, "documents"), new_run_dir(spark, "collocations"))
