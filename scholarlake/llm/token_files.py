"""Token ids of a corpus as flat binary files that trainers memory-map.

A data set is a folder of parts. Part k has three files: ``.bin`` with the
ids of its documents one after another as unsigned integers, ``.idx`` with
64-bit offsets (where each document starts in the part, and the part's end),
and ``.ids`` with the documents' 64-bit ids. The ``parts`` table lists the
files and where each part starts in the whole corpus, a prefix sum over the
parts before it. Only listed files belong to the data set, so what a failed
or repeated task attempt left behind is never read.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.llm.bpe import chunk_encoder
from scholarlake.llm.storage import create, random_access, staged

NULL_ID = np.iinfo("int64").min  # how .ids files store a null document id
PARTS_SCHEMA = "part int, path string, dtype string, n_documents long, n_tokens long"


def _id_type(tokenizer_path: str) -> str:
    """The smallest unsigned integer type that holds every id of the vocabulary."""
    with open(tokenizer_path, encoding="utf-8") as f:
        config = json.load(f)
    ids = [*config["model"]["vocab"].values(), *(t["id"] for t in config["added_tokens"])]
    return "<u2" if max(ids) < 1 << 16 else "<u4"


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str,
                      end_id: int = 0) -> DataFrame:
    """Encode ``documents`` (doc_id, text) under ``folder``; return its parts table.

    Documents lie in ascending order of id, null ids first and equal ids in
    order of text. Each ends with ``end_id``, so a null or empty text has one
    token. An empty table gives no parts.
    """
    dtype = _id_type(tokenizer_path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = chunk_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        path, ids, ends, total = f"{folder}/data/{part:06}-{uuid.uuid4().hex}", [], [], 0
        batch = next(batches, None)
        if batch is None:
            return
        with create(f"{path}.bin") as out:
            while batch is not None:
                for text in batch["text"]:
                    tokens = np.frombuffer(encoder.encode(text) + end, "<u4")
                    out.write(tokens.astype(dtype).tobytes())
                    total += len(tokens)
                    ends.append(total)
                ids.append(batch["doc_id"].to_numpy("int64"))
                batch = next(batches, None)
        with create(f"{path}.idx") as out:
            out.write(np.array([0, *ends], "<i8").tobytes())
        with create(f"{path}.ids") as out:
            out.write(np.concatenate(ids).astype("<i8").tobytes())
        yield pd.DataFrame({"part": [part], "path": path, "dtype": dtype,
                            "n_documents": len(ends), "n_tokens": total})

    ordered = (documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
                                F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    written = staged(ordered.mapInPandas(write, PARTS_SCHEMA), f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row a part
    return staged(written.withColumns({
        "first_token": F.coalesce(F.sum("n_tokens").over(before), F.lit(0)),
        "first_document": F.coalesce(F.sum("n_documents").over(before), F.lit(0)),
    }), f"{folder}/parts")


def read_part(path: str, dtype: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each document of a part: its id, where it starts in the part, its token ids."""
    with random_access(f"{path}.idx") as idx, random_access(f"{path}.ids") as ids:
        offsets = np.frombuffer(idx.read(), "<i8")
        doc_ids = np.frombuffer(ids.read(), "<i8")
    width = np.dtype(dtype).itemsize
    with random_access(f"{path}.bin") as data:
        for doc_id, start, end in zip(doc_ids, offsets[:-1], offsets[1:]):
            data.seek(int(start) * width)
            yield doc_id, start, np.frombuffer(data.read(int(end - start) * width), dtype)


def read_token_files(parts: DataFrame) -> DataFrame:
    """Documents read back: doc_id, start in the corpus, n_tokens, ids_crc32.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit
    integers, whatever type the files hold.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                rows = [(None if d == NULL_ID else int(d), part.first_token + int(s), len(t),
                         zlib.crc32(t.astype("<u4").tobytes()))
                        for d, s, t in read_part(part.path, part.dtype)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]
                                   ).astype({"doc_id": "Int64"})

    n_parts = max(1, parts.count())
    return (parts.repartition(n_parts, "part")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
