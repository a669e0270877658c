"""Removes lines that an earlier document already holds.

Most lines of a corpus occur once, so only suspected repeats are shuffled. Two
Bloom filters find them: one holds the lines seen once, the other those seen
twice. Each task fills both for its documents. Merged, a bit counts as seen
twice if one task saw it twice or two tasks saw it once. Lines that the second
filter knows are suspects; grouping them shows which really repeat and which
document holds them first. Filters that grow too full only make more suspects.

Lines compare without white space at their ends, and A-Z like a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from scholarlake.llm.shingles import mix
from scholarlake.llm.storage import staged

WHITE_SPACE = b" \t\n\v\f\r"
PROBES = 3  # bits that a line sets
BITS_PER_LINE = 16
SEGMENT = 1 << 19  # bits of a filter that are merged together
MAX_BITS = 1 << 30  # largest filter: 128 MiB are broadcast at most


def line_print(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit fingerprint of what counts of a line; None if it is too short to compare."""
    key = line.strip(WHITE_SPACE).lower()  # bytes lower A-Z only
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxh3_128_digest(key)


def _prints(text: bytes | None, min_chars: int) -> set[bytes]:
    return {line_print(line, min_chars) for line in (text or b"").split(b"\n")} - {None}


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each hash in a filter of ``bits`` bits (a power of two), a row per probe."""
    shift = np.uint64(65 - bits.bit_length())
    return np.stack([mix(hashes + np.uint64(k)) >> shift for k in range(PROBES)])


def _segments(places: np.ndarray, bits: int) -> list[bytes | None]:
    """A filter with the given bits set, cut into packed segments; None where no bit is set."""
    places, width = np.sort(places, axis=None), min(SEGMENT, bits)
    bounds = np.searchsorted(places, np.arange(0, bits + 1, width).astype("u8"))
    segments: list[bytes | None] = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        flags = np.zeros(width, "?")
        flags[places[start:end] % np.uint64(width)] = True
        segments.append(np.packbits(flags, bitorder="little").tobytes() if end > start else None)
    return segments


def _seen_twice(lines: DataFrame, bits: int, min_chars: int) -> bytes:
    """The merged filter of lines that two documents (column ``text``) seem to hold."""
    width = min(SEGMENT, bits) // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [b"".join(_prints(text.as_py(), min_chars)) for batch in batches for text in batch.column("text")]
        hashes = np.frombuffer(b"".join(prints), "u8")[::2]
        values, counts = np.unique(hashes, return_counts=True)
        filters = [_segments(_places(h, bits), bits) for h in (values, values[counts > 1])]
        for segment, (once, twice) in enumerate(zip(*filters)):
            if once:
                yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()),
                                                  "once": pa.array([once], pa.binary()),
                                                  "twice": pa.array([twice], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, segment = np.zeros(width, "u1"), np.zeros(width, "u1"), None
        for batch in batches:
            for row in batch.to_pylist():
                segment, seen = row["segment"], np.frombuffer(row["once"], "u1")
                twice |= once & seen
                once |= seen
                if row["twice"]:
                    twice |= np.frombuffer(row["twice"], "u1")
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()),
                                          "twice": pa.array([twice.tobytes()], pa.binary())})

    filled = lines.mapInArrow(fill, "segment int, once binary, twice binary")
    merged = filled.groupBy("segment").applyInArrow(merge, "segment int, twice binary")
    whole = bytearray(bits // 8)
    for row in merged.toLocalIterator():
        whole[row["segment"] * width:(row["segment"] + 1) * width] = row["twice"]
    return bytes(whole)


def _suspects(texts: DataFrame, twice: bytes, min_chars: int) -> DataFrame:
    """``holder`` and ``print`` of the lines of ``texts`` (holder, text) that the filter knows."""
    shared = texts.sparkSession.sparkContext.broadcast(twice)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(shared.value, "u1")
        for batch in batches:
            prints = [b"".join(_prints(text.as_py(), min_chars)) for text in batch.column("text")]
            holders = np.repeat(batch.column("holder").to_numpy(), [len(p) // 16 for p in prints])
            every = np.frombuffer(b"".join(prints), "u8").reshape(-1, 2)
            places = _places(every[:, 0], len(known) * 8)
            hit = (known[places >> np.uint64(3)] >> (places & np.uint64(7)).astype("u1") & 1).all(axis=0)
            found = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(16), int(hit.sum()), [None, pa.py_buffer(every[hit].tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(holders[hit]), found.cast(pa.binary())], ["holder", "print"])

    return texts.mapInArrow(suspect, "holder long, print binary")


def drop_repeated_lines(documents: DataFrame, work_dir: str, min_chars: int = 10) -> DataFrame:
    """``documents`` (doc_id, text) without the lines that a smaller doc_id holds.

    A line of at least ``min_chars`` code points (without outer white space)
    that two or more documents hold stays only in the one with the smallest
    doc_id, as often as it occurs there. Rows that share a doc_id are parts of
    one document; those with a null doc_id are parts of one that comes last. A
    null or empty text is one empty line.

    Returns doc_id, text, n_lines (before dropping) and n_dropped. Lines are
    told apart by 128-bit hashes.
    """
    holder = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("holder")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", holder, F.encode(text, "UTF-8").alias("text"))
    breaks = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit("")))
    n_lines = documents.agg(F.coalesce(F.sum(breaks + 1), F.lit(0))).first()[0]
    bits = min(MAX_BITS, max(SEGMENT, 1 << (BITS_PER_LINE * n_lines).bit_length()))

    twice = _seen_twice(texts.select("text"), bits, min_chars)
    suspects = staged(_suspects(texts.select("holder", "text"), twice, min_chars), f"{work_dir}/suspects")
    repeats = staged(suspects.groupBy("print").agg(F.min("holder").alias("first"), F.max("holder").alias("last"))
                     .where("first < last").drop("last"), f"{work_dir}/repeats")
    dropped = (suspects.join(repeats, "print").where("holder > first")
               .groupBy("holder").agg(F.collect_set("print").alias("dropped")))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, gone in zip(batch.column("text"), batch.column("dropped")):
                lines = kept = text.as_py().split(b"\n")
                if gone.is_valid:
                    prints = set(gone.as_py())
                    kept = [line for line in lines if line_print(line, min_chars) not in prints]
                texts.append(b"\n".join(kept).decode())
                counts.append((len(lines), len(lines) - len(kept)))
            n_before, n_dropped = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_before, pa.int64()),
                 pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (texts.join(dropped, "holder", "left").select("doc_id", "text", "dropped")
            .mapInArrow(drop, f"doc_id {id_type}, text string, n_lines long, n_dropped long"))
