"""Streams reach the batch result and survive stops and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from scholarlake.plans import dashboards as D
from scholarlake.sources.tables import Portfolio, read_tables
from scholarlake.streaming import headcount as H
from tests.conftest import data_dir


def _split(table_file: str, parts: int, reverse: bool) -> list[str]:
    """Write the table as ``parts`` files, chunks in reverse key order if asked."""
    data = pq.read_table(table_file)
    n = data.num_rows
    size = (n + parts - 1) // parts
    chunks = [data.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks.reverse()
    folder = tempfile.mkdtemp(prefix="chunks-")
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _feed(paths: list[str], source: str) -> None:
    for p in paths:
        shutil.copy(p, os.path.join(source, os.path.basename(p)))


def _outcomes(df):
    return sorted(tuple(r) for r in df.collect())


def test_headcount_counts_each_pair_once_across_restarts(spark):
    folder = data_dir("sf0.001")
    tables = read_tables(spark, folder)
    paths = _split(f"{folder}/researcher_event.parquet", 3, reverse=False)
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    _feed(paths[:2], source)
    H.stream_event_headcount(spark, tables["researcher"], tables["sci_event"], source, work,
                             files_per_batch=1).awaitTermination()
    _feed(paths[2:], source)
    # The same pairs delivered again after the restart must not count twice.
    shutil.copy(paths[0], os.path.join(source, "again-000.parquet"))
    H.stream_event_headcount(spark, tables["researcher"], tables["sci_event"], source, work,
                             files_per_batch=1).awaitTermination()
    got = H.current_headcount(spark, work)
    p = Portfolio(tables)
    want = (D.event_enrolments(p).groupBy("event_id").count()
            .join(p.sci_event.select("event_id", "event_name"), "event_id")
            .select("event_id", "event_name", "count"))
    assert _outcomes(got) == _outcomes(want)
    total = sum(r.enrolled_count for r in got.collect())
    assert total == D.event_enrolments(p).count()
