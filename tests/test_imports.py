"""Text exports: an exact round trip, and rows that don't fit. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scholarlake.operators import imports
from scholarlake.operators.imports import EXPORTED, import_text_export
from scholarlake.sources.text_export import read_export, write_export
from tests.conftest import normalise

HARD = [None, "", " ", "\\", "\\N", "\\\\n", "a\\nb", "a\nb", "tab\there", "\r\n", "\\\n\\", '"quoted", it\'s', "é é",
        "  \x85", "N", "\b\f\v", "x\\t\\\\t"]


def test_text_survives_exactly(spark):
    path = tempfile.mkdtemp(prefix="export-") + "/t"
    rows = [(a, b) for a in HARD for b in HARD]
    write_export(spark.createDataFrame(rows, "a string, b string"), path)
    read = read_export(spark, path, ["a", "b"])
    assert normalise(read.select("a", "b").collect()) == normalise(rows)
    assert read.where("NOT fits").count() == 0


@pytest.fixture(scope="module")
def imported(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    lines = {
        "funder": ["1\tFund\t99999999999999.99\tPrivado\tS", "2\tFund\t0.10\tPrivado\tS", "3\tFund\t1.005\tPrivado\tS",
                   "4\tFund\t-7\t\\N\tS", "5\tFund\t1e3\tPrivado\tS"],
        "project": ["1\tP\t1.00\t2026-02-30\t\\N\tA\tS", "2\tP\t1.00\t2026-02-28\t\\N\tA\tS", "3\tP\t1.00\t2026-2-8\t\\N\tA\tS",
                    "4\tP\t1.00\t2026-02-28", "5\t" + "x" * 256 + "\t1.00\t2026-01-01\t\\N\tAB\tS"],
        "report": ["1\ttwo\\nlines\t\t2026-01-01\t1\t1"] * 2,
        "lab": [" 1\tL\tU\tA\tS", "9223372036854775808\tL\tU\tA\tS"],
    }
    for table in EXPORTED:
        values = [(line,) for line in lines.get(table, [])]
        spark.createDataFrame(values, "value string").write.text(f"{folder}/in/{table}")
    return import_text_export(spark, f"{folder}/in", f"{folder}/out"), f"{folder}/out"


def test_rows_load_whole_or_not_at_all(spark, imported):
    def table(name):
        return normalise(spark.read.parquet(f"{imported[1]}/tables/{name}").collect())

    assert table("funder") == normalise([(2, "Fund", Decimal("0.10"), "Privado", "S"), (4, "Fund", Decimal("-7.00"), None, "S")])
    assert table("project") == [(2, "P", Decimal("1.00"), dt.date(2026, 2, 28), None, "A", "S")]
    assert table("report") == [(1, "two\nlines", "", dt.date(2026, 1, 1), 1, 1)] * 2
    assert table("lab") == table("authorship") == []


def test_quarantine_names_column_and_text(spark, imported):
    found = spark.read.parquet(f"{imported[1]}/quarantine").select(
        "table_name", "column_name", F.substring("value", 1, 20)).collect()
    assert normalise(found) == normalise([
        ("funder", "investment", "99999999999999.99"), ("funder", "investment", "1.005"), ("funder", "investment", "1e3"),
        ("project", "start_date", "2026-02-30"), ("project", "start_date", "2026-2-8"), ("project", None, "4\tP\t1.00\t2026-02-28"),
        ("project", "project_name", "x" * 20), ("project", "status", "AB"),
        ("lab", "lab_id", " 1"), ("lab", "lab_id", "9223372036854775808")])


def test_summary_counts_what_was_loaded(imported):
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in imported[0].collect()}
    assert len(rows) == sum(len(schema) for schema in EXPORTED.values())
    assert rows["report", "body"] == (2, 1, 18) and rows["report", "progress"] == (2, 1, 0)
    assert rows["funder", "funder_type"] == (1, 1, 7) and rows["funder", "investment"] == (2, 2, None)
    assert rows["lab", "lab_name"] == (0, 0, 0) and rows["authorship", "researcher_id"] == (0, 0, None)


def test_summary_hashes_only_texts(spark):
    rows = spark.createDataFrame([(1, "1", None), (1, "1", 7), (2, None, 7), (None, "", 7)], "id long, name string, size int")
    summary = imports.describe(rows, "t")
    assert normalise(summary.collect()) == normalise([("t", "id", 3, 2, None), ("t", "name", 3, 2, 2), ("t", "size", 3, 1, None)])
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 1


def test_each_line_is_parsed_once(spark, monkeypatch):
    folder, parsed = tempfile.mkdtemp(prefix="export-"), spark.sparkContext.accumulator(0)
    for table in EXPORTED:
        lines = [("1\tFund\t1.00\tPrivado\tS",), ("2\tFund\tx\tPrivado\tS",)] if table == "funder" else []
        spark.createDataFrame(lines, "value string").write.text(f"{folder}/in/{table}")

    def counted(*args):
        def count(batches):
            for batch in batches:
                parsed.add(len(batch))
                yield batch

        rows = read_export(*args)
        return rows.mapInPandas(count, rows.schema)

    monkeypatch.setattr(imports, "read_export", counted)
    import_text_export(spark, f"{folder}/in", f"{folder}/out")
    assert parsed.value == 2
