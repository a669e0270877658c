"""Groups near-duplicate documents: SetSketch candidates, confirmed on full shingle sets.

Every text gets a sketch of exponentially spaced registers. Register i holds
how small the least of its set's exponentially distributed hash values is, on
a logarithmic scale cut off to a byte; the sketch of a union is the registers'
maximum. Similar sets share registers, so texts that agree on a band of them
are candidates. A likelihood test over all registers discards unlikely pairs,
and the full sets decide about the rest.

No pairs are listed within a group of candidates. Texts are compared with the
group's most typical member first. Only those left in different components
are then compared with each other component's members, a block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.shingles import mix, shingle_sets
from scholarlake.llm.storage import staged
from scholarlake.operators.components import connected_components

BANDS, ROWS = 51, 5
REGISTERS = BANDS * ROWS
SPACING = 1.1  # ratio of neighbouring register steps
PLAUSIBLE = 0.15  # five standard errors of an estimate from all registers
NO_ID = (1 << 63) - 1  # stands for a null doc_id: after all others
MEMBERS = 1024  # texts of a component or bucket compared at once

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 31, REGISTERS, dtype="u4") * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, REGISTERS, dtype="u4")


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers (one row per set) of non-empty shingle sets."""
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype("u4")
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    registers = np.empty((len(sets), REGISTERS), "u1")
    for i in range(REGISTERS):
        least = np.minimum.reduceat(hashes * _FACTORS[i] + _SHIFTS[i], starts)
        exponential = -np.log1p(-(least + 0.5) / 2 ** 32)  # the least of exponential values
        registers[:, i] = np.clip(np.floor(30 - np.log(exponential) / math.log(SPACING)), 0, 255)
    return registers


def plausible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of sketched sets reaches ``similarity``.

    ``a`` and ``b`` hold one column of registers per set.

    Larger, smaller and equal registers are counted; the likelihood of the
    three counts, given both set sizes, is concave in the similarity, so its
    slope at ``similarity`` tells on which side the maximum lies.
    """
    # Counts up to REGISTERS fit a byte, which numpy adds many at a time.
    more, less = (mask.view("u1").sum(0, dtype="u1").astype("f8") for mask in (a > b, a < b))
    share = n_a / (n_a + n_b)
    step = (SPACING - 1) / SPACING

    def chance(x):  # that one register exceeds the other, and its derivative
        inner = 1 - np.clip(x, 1e-9, 1) * step
        return -np.log(inner) / math.log(SPACING), step / inner / math.log(SPACING)

    p_more, d_more = chance(share - (1 - share) * similarity)
    p_less, d_less = chance(1 - share - share * similarity)
    d_more, d_less = -(1 - share) * d_more, -share * d_less
    slope = (more * d_more / p_more + less * d_less / p_less
             - (REGISTERS - more - less) * (d_more + d_less) / (1 - p_more - p_less))
    return (slope >= 0) & (np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b))


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, mark, n_shingles, a 128-bit fingerprint of the set, registers and band hashes.

    ``documents`` has doc_id, mark (of the text, passed on) and text.
    """
    schema = ("doc_id long, mark long, n_shingles long, print_a long, print_b long, registers binary, "
              "bands array<long>")

    arrow = pa.schema([*((c, pa.int64()) for c in ("doc_id", "mark", "n_shingles", "print_a", "print_b")),
                       ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = list(shingle_sets(part.column("text")))
                full = [s for s in sets if len(s)]
                registers = iter(sketch(full) if full else ())
                rows = []
                for doc_id, mark, shingles in zip(*(part.column(c).to_pylist() for c in ("doc_id", "mark")), sets):
                    own, bands = None, None
                    if len(shingles):
                        own = next(registers)
                        keys = np.zeros(BANDS, "u8") + np.arange(BANDS, dtype="u8")
                        for column in own.reshape(BANDS, ROWS).T:
                            keys = mix(keys * np.uint64(257) + column)
                        bands = keys.view("i8")
                    prints = [int(f(shingles).sum(dtype="u8").astype("i8")) for f in (mix, lambda s: mix(~s))]
                    rows.append((doc_id, mark, len(shingles), *prints, None if own is None else own.tobytes(), bands))
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in rows], schema=arrow)

    return documents.mapInArrow(compute, schema)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        registers = (np.frombuffer(b"".join(s), "u1").reshape(-1, REGISTERS).T for s in (a, b))
        return pd.Series(plausible(*registers, n_a.to_numpy(), n_b.to_numpy(), percent / 100 - PLAUSIBLE))

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = (shingle_sets(pa.array(s, pa.large_string())) for s in (a, b))
        return pd.Series([_similar(x, y, percent) for x, y in zip(*sets)])

    def of(table: DataFrame, side: str) -> DataFrame:
        return table.select(*(F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in table.columns))

    small = sketches.select("node", "registers", "n_shingles")
    kept = (pairs.join(of(small, "a"), "a").join(of(small, "b"), "b")
            .where(likely("registers_a", "registers_b", "n_shingles_a", "n_shingles_b")).select("a", "b"))
    return (kept.join(of(texts, "a"), "a").join(of(texts, "b"), "b")
            .where(similar("text_a", "text_b")).select("a", "b"))


def _open_questions(members: DataFrame, percent: int) -> DataFrame:
    """(probe, target): a text, and another component in one of its buckets it may belong to.

    ``members`` lists bucket, n (rows in it), node, component, size (of the
    component), registers and n_shingles for buckets with several components.
    A bucket is compared in blocks, and only the smaller component's texts ask.
    """
    sized = members.withColumn("blocks", F.ceil(F.col("n") / MEMBERS).cast("int"))
    dealt = sized.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = pairs.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                          "node", "component", "size", "registers", "n_shingles")

    def ask(group: pa.Table) -> pa.Table:
        # Smaller components first, so that all a text may ask about lies behind it.
        columns = [group[c].to_numpy() for c in ("size", "component", "n_shingles", "node")]
        order = np.lexsort((-columns[1], columns[0]))
        _, component, n, node = (c[order] for c in columns)
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), "u1").reshape(-1, REGISTERS)[order].T.copy()
        rank = np.append(0, np.cumsum(component[1:] != component[:-1]))
        probes, targets, step = [], [], max(1, (1 << 20) // registers.size)
        for k in range(0, len(order), step):
            own, rest = slice(k, k + step), slice(k, None)
            near = plausible(registers[:, own, None], registers[:, None, rest], n[own, None], n[None, rest],
                             percent / 100 - PLAUSIBLE) & (rank[own, None] < rank[None, rest])
            starts = np.unique(rank[rest], return_index=True)[1]
            text, other = np.nonzero(np.logical_or.reduceat(near, starts, axis=1))
            probes.append(node[own][text])
            targets.append(component[rest][starts[other]])
        return pa.table({"probe": np.concatenate(probes), "target": np.concatenate(targets)})

    return placed.groupBy("bucket", "i", "j").applyInArrow(ask, "probe long, target long").distinct()


def _answers(questions: DataFrame, components: DataFrame, texts: DataFrame, percent: int,
             work_dir: str) -> DataFrame:
    """Edges (a, b) from each probe to a similar member of its target, where there is one.

    Members and probes of a component are both dealt in blocks, and each block
    of one meets each of the other in a group of its own.
    """
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("blocks"))
    asked = staged(questions.groupBy(F.col("target").alias("component"))
                   .agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("turns")).join(sizes, "component"),
                   f"{work_dir}/asked")

    def part(count: str):
        return F.pmod(F.xxhash64("node"), count).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    members = (components.join(asked, "component").join(texts, "node")
               .select("component", part("blocks").alias("block"), every("turns").alias("turn"),
                       "node", "text", F.lit(False).alias("probes")))
    probes = (questions.withColumnsRenamed({"probe": "node", "target": "component"})
              .join(asked, "component").join(texts, "node")
              .select("component", every("blocks").alias("block"), part("turns").alias("turn"),
                      "node", "text", F.lit(True).alias("probes")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(group["text"], pa.large_string())))
        node, asks = group["node"].to_numpy(), group["probes"].to_numpy()
        held, found = np.flatnonzero(~asks), []
        if not len(held):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes_ = np.array([len(sets[k]) for k in held])
        every, where = np.unique(np.concatenate([sets[k] for k in held]), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes_)[:-1]])
        for k in np.flatnonzero(asks):
            shared = np.isin(every, sets[k], assume_unique=True)
            common = np.add.reduceat(shared[where].astype("i8"), starts)
            hits = np.flatnonzero(100 * common >= percent * (sizes_ + len(sets[k]) - common))
            if len(hits):
                found.append((node[k], node[held[hits[0]]]))
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return members.union(probes).groupBy("component", "block", "turn").applyInPandas(compare, "a long, b long")


def _judge(documents: DataFrame, work_dir: str, percent: int) -> DataFrame:
    """doc_id, mark, n_shingles, component_id and survives of every row of ``documents``.

    ``documents`` has doc_id (never null), mark and text. Small tables are
    stored before a large one is joined with them: only then can Spark split
    the rows of a key that many texts share.
    """
    sketches = staged(sketch_documents(documents), f"{work_dir}/sketches")
    known = sketches.where("n_shingles > 0")
    # A node stands for all texts with one set of shingles. The first lends its sketch and text.
    same_set = ["n_shingles", "print_a", "print_b"]
    nodes = staged(known.groupBy(same_set).agg(F.min(F.struct("doc_id", "mark")).alias("first"))
                   .select(*same_set, "first.*", F.monotonically_increasing_id().alias("node")), f"{work_dir}/nodes")
    rows = sketches.select("doc_id", "mark", *same_set).join(nodes.select(*same_set, "node"), same_set, "left")
    first = ["doc_id", "mark"]
    distinct = staged(known.select(*first, "n_shingles", "registers", "bands")
                      .join(nodes.select(*first, "node"), first).dropDuplicates(first), f"{work_dir}/distinct")

    in_buckets = distinct.select("node", F.explode("bands").alias("bucket"))
    shared = staged(in_buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), f"{work_dir}/shared")
    members = staged(in_buckets.join(shared, "bucket"), f"{work_dir}/members")
    # The member found in the fullest buckets is most like the others.
    typical = members.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = staged(members.join(typical, "node").groupBy("bucket")
                  .agg(F.max(F.struct("company", F.negative("node").alias("id"))).alias("top"))
                  .select("bucket", F.negative("top.id").alias("b")), f"{work_dir}/hubs")
    pairs = members.join(hubs, "bucket").select(F.col("node").alias("a"), "b").where("a <> b").distinct()

    candidates = members.select("node").distinct()
    small = staged(distinct.select("node", *first, "registers", "n_shingles").join(candidates, "node", "semi"),
                   f"{work_dir}/candidates")
    texts = staged(documents.join(small.select("node", *first), first).dropDuplicates(first).select("node", "text"),
                   f"{work_dir}/texts")
    small = small.select("node", "registers", "n_shingles")
    links = staged(_confirmed(pairs, small, texts, percent), f"{work_dir}/links")
    found = connected_components(links, f"{work_dir}/stars")
    components = staged(candidates.join(found, "node", "left")
                        .select("node", F.coalesce("component", "node").alias("component")), f"{work_dir}/components")

    # What the hubs left open: buckets that still hold several components. Of
    # two texts one is the hub, so those have been compared already.
    sizes = staged(components.groupBy("component").agg(F.count("*").alias("size")), f"{work_dir}/sizes")
    labelled = members.where("n > 2").join(components, "node")
    several = staged(labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                     .where("x <> y").select("bucket"), f"{work_dir}/several")
    open_members = labelled.join(several, "bucket").join(sizes, "component").join(small, "node")
    questions = staged(_open_questions(open_members, percent), f"{work_dir}/questions")
    more = staged(_answers(questions, components, texts, percent, work_dir), f"{work_dir}/more")

    final = connected_components(links.union(more), f"{work_dir}/final")
    placed = staged(nodes.select("node", "doc_id").join(final, "node", "left")
                    .select("node", "doc_id", F.coalesce("component", "node").alias("component")), f"{work_dir}/placed")
    tops = staged(placed.groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("top")), f"{work_dir}/tops")
    judged = staged(placed.join(tops, "component").select("node", "top"), f"{work_dir}/judged")
    return rows.join(judged, "node", "left").select(
        "doc_id", "mark", "n_shingles", F.coalesce("top.doc_id", "doc_id").alias("component_id"),
        F.coalesce((F.col("doc_id") == F.col("top.doc_id")) & (F.col("node") == F.col("top.node")), F.lit(True))
        .alias("survives"))


def _identified(doc_id: Column, text: Column) -> list[Column]:
    """Columns that identify a row's content: its id, a last one if it is null, and its text's hash."""
    return [F.coalesce(doc_id.cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("mark")]


def near_duplicates(documents: DataFrame, work_dir: str, percent: int = 75) -> DataFrame:
    """Component and survivor flag of every row of ``documents`` (doc_id, text).

    Texts are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` percent. ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks that document.
    Null, empty and blank texts are linked with nothing. Rows that repeat a
    doc_id with another text are judged by their own text. Rows with a null
    doc_id come after all others: one is kept if its component has no id.
    """
    judged = _judge(documents.select(*_identified(F.col("doc_id"), F.col("text")), "text"), work_dir, percent)
    nameless = F.col("doc_id") == NO_ID
    return judged.select(
        F.when(~nameless, F.col("doc_id")).alias("doc_id"), "n_shingles",
        F.when(F.col("component_id") != NO_ID, F.col("component_id")).alias("component_id"),
        F.when(nameless, F.col("survives")).otherwise(F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, work_dir: str, percent: int = 75) -> DataFrame:
    """``documents`` with one row of each component left, the one with the smallest doc_id.

    Rows without an id are compared like all others. Rows without words stay,
    but of rows with the same id and text one is left.
    """
    identified = documents.select(F.struct("*").alias("row"), *_identified(F.col("doc_id"), F.col("text")))
    judged = _judge(identified.select("doc_id", "mark", "row.text"), work_dir, percent)
    kept = judged.where("survives").select("doc_id", "mark")
    return (identified.join(kept, ["doc_id", "mark"], "semi").dropDuplicates(["doc_id", "mark"])
            .select("row.*"))
