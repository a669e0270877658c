"""Plain-SQL statements of what each query returns, for cross-checking in DuckDB.

Each ``sql/<name>.sql`` states what the query of that name returns using
plain joins over the stored tables (registered under their table names),
joining rows the way the reports are defined, without the per-id shortcuts
the Spark plans use. Test suites run both and compare.
Dated views are stated for the run date ``2026-07-01``.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("scholarlake.plans") / "sql"


def statement_names() -> list[str]:
    return sorted(f.name[:-4] for f in _FOLDER.iterdir()
                  if f.name.endswith(".sql") and not f.name.startswith("_"))


def statement_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    prefix = (_FOLDER / "_relations.sql").read_text()
    body = (_FOLDER / f"{name}.sql").read_text()
    return prefix + "\n" + body
