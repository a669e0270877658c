"""Packs tokenised documents into as few fixed-size training sequences as it can.

Documents of one length are interchangeable, so the bin-packing instance is
the count of pieces per length: at most ``capacity`` numbers, however large
the corpus. Spark counts the lengths, the plan is made on those counts, and
Spark hands its places out to the pieces by their rank within their length.

The plan first applies Martello and Toth's dominance reduction: it fixes
small sets of pieces that provably can replace whatever else could share a
sequence with their largest piece. Best fit places the remainder, longest
pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.llm.bpe import chunk_encoder
from scholarlake.llm.storage import staged

Plan = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how often

PIECES_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                 "part int, rank_in_part long")


def _largest(lengths: list[int], left: Counter, limit: int, used: tuple[int, ...] = ()) -> int:
    """The largest length up to ``limit`` with a piece left besides ``used``; 0 if none."""
    for length in reversed(lengths[:bisect_left(lengths, limit + 1)]):
        if left[length] > used.count(length):
            return length
    return 0


def dominating_set(size: int, lengths: list[int], left: Counter, capacity: int
                   ) -> tuple[int, ...] | None:
    """A set with ``size`` that dominates every feasible set holding it, or None.

    A set dominates another if the other's pieces can be dealt out to pieces
    of the first that are at least as long: then some best packing holds it.
    """
    room = capacity - size
    partner = _largest(lengths, left, room, (size,))
    if not partner:
        return (size,)
    if partner == room:
        return (size, partner)
    smallest = []
    for length in lengths:
        smallest += [length] * min(3, left[length] - (length == size))
        if len(smallest) >= 3:
            break
    if sum(smallest[:2]) > room or len(smallest) < 2:  # only one more piece fits
        return (size, partner)
    if sum(smallest[:3]) <= room and len(smallest) > 2:
        return None  # three more fit: too many alternatives to dominate
    # Two more fit. In every such pair the shorter one is at most ``shorter``.
    shorter = next(s for s in reversed(lengths[:bisect_left(lengths, room // 2 + 1)])
                   if left[s] > (s == size) and _largest(lengths, left, room - s, (size, s)) >= s)
    best_pair = max(s + _largest(lengths, left, room - s, (size, s)) for s in lengths
                    if s <= room // 2 and left[s] > (s == size))
    if partner >= best_pair:
        return (size, partner)
    third = _largest(lengths, left, room - partner, (size, partner))
    return (size, partner, third) if third >= shorter else None


def reduce_instance(counts: dict[int, int], capacity: int) -> tuple[Plan, Counter]:
    """Fix dominating sets, as often as their pieces last; return them and the rest."""
    left, plan = Counter(counts), []
    for size in sorted(counts, reverse=True):
        while left[size] > 0:
            lengths = sorted(k for k, n in left.items() if n > 0)
            found = dominating_set(size, lengths, left, capacity)
            if found is None:
                break
            need = Counter(found)
            times = min(left[k] // n for k, n in need.items())
            plan.append((found, times))
            left.subtract({k: n * times for k, n in need.items()})
    return plan, +left


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best fit, longest first: each piece joins the fullest sequence that holds it.

    Equal sequences are handled together, so the work depends on the number
    of lengths and not on the number of pieces.
    """
    open_sets: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by room left
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = min((r for r in open_sets if r >= length), default=None)
            if room is None:
                held, times, room = (), n, capacity
            else:
                held, times = open_sets[room].pop()
            each = min(room // length, n)
            filled = min(times, n // each)
            if held and filled < times:
                open_sets[room].append((held, times - filled))
            if not open_sets.get(room, True):
                del open_sets[room]
            open_sets.setdefault(room - each * length, []).append((held + (length,) * each, filled))
            n -= each * filled
    return [entry for sets in open_sets.values() for entry in sets]


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    fixed, rest = reduce_instance(counts, capacity)
    return fixed + best_fit(rest, capacity)


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int,
                     end_id: int) -> DataFrame:
    """Each document's token ids, cut only where longer than ``capacity``.

    ``rank_in_part`` numbers the pieces of one length within a task.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = chunk_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    data = ids[4 * start:4 * (start + capacity)]
                    length = len(data) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(data), part, seen[length]))
                    seen[length] += 1
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES_SCHEMA.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    return (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(cut, PIECES_SCHEMA))


def _places(plan: Plan) -> tuple[np.ndarray, ...]:
    """Runs of equal places, ordered by length and first rank.

    A run covers the pieces of one length whose rank lies in it: per sequence
    ``copies`` of them, from ``offset`` on, in sequences from ``first`` on.
    """
    runs, ranks, first = [], Counter(), 0
    for held, times in plan:
        offset = 0
        for length, copies in sorted(Counter(held).items(), reverse=True):
            runs.append((length, ranks[length], copies, offset, first))
            ranks[length] += copies * times
            offset += copies * length
        first += times
    return tuple(np.array(sorted(runs), "int64").reshape(-1, 5).T)


def pack_documents(documents: DataFrame, tokenizer_path: str, work_dir: str,
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Assign every piece of every document a place in a training sequence.

    ``documents`` needs doc_id (an integer) and text; each row is packed, so
    repeated ids give repeated pieces. A null or empty text is its end token
    alone. Returns doc_id, piece, start (its document's ids before it),
    length, ids_crc32, sequence_id and offset (its place, gapless from 0).
    An empty table gives an empty result; other columns are ignored.
    """
    pieces = staged(tokenised_pieces(documents, tokenizer_path, capacity, end_id),
                    f"{work_dir}/pieces")
    per_part = pieces.groupBy("length", "part").count()
    before = (Window.partitionBy("length").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))  # a row for each part
    bases = staged(per_part.withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))),
                   f"{work_dir}/bases")
    # At most ``capacity`` rows, whatever the corpus.
    counts = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    length, rank, copies, offset, first = _places(plan_packing(counts, capacity))
    run_key = length << 44 | rank

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranks = (batch.pop("base") + batch.pop("rank_in_part")).to_numpy("int64")
            lengths = batch["length"].to_numpy("int64")
            run = np.searchsorted(run_key, lengths << 44 | ranks, side="right") - 1
            sequence, copy = np.divmod(ranks - rank[run], copies[run])
            batch["sequence_id"] = first[run] + sequence
            batch["offset"] = offset[run] + copy * lengths
            yield batch.astype({"doc_id": "Int64"})

    return (pieces.join(bases.select("length", "part", "base"), ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "base", "rank_in_part")
            .mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                "sequence_id long, offset long"))
