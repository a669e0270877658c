"""Typed scans of the portfolio tables and the resolved relations analyses use.

``read_table`` reads one Parquet table with its declared schema and fails
when a column is missing or has another type. ``Portfolio`` bundles the
twelve tables and derives, lazily, the relations every analysis agrees on:

* link tables are distinct pairs (a link delivered twice counts once);
* links and references to ids missing from their table are ignored;
* an evaluation_id counts once (repeated deliveries are exact copies).

Nothing here calls an action; every relation is a lazy plan that Catalyst
prunes to the columns a query needs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import cached_property
from urllib.parse import urlsplit

import pandas as pd
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from scholarlake.schema import LINKS, SCHEMAS


# Stores whose files tasks can open by themselves.
ARROW_STORES = ("", "file", "hdfs", "s3", "gs")
MOST_PROBLEMS = 100  # of single files, named in an error


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _compatible(found.elementType, declared.elementType)
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(found, (T.TimestampNTZType, T.TimestampType))
    return found == declared


# Footer checks already passed in this process, keyed by the table's files as
# they stood: whether the stored types equal the declared ones exactly.
_CHECKED: dict[tuple, bool] = {}


def _files(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every data file of a table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(folder, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def _problems(found: T.StructType, declared: T.StructType, partitions: set[str] = frozenset()) -> list[str]:
    """Declared columns that files with schema ``found`` lack or hold with another type."""
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name in partitions:
            continue
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif not _compatible(types[field.name], field.dataType):
            problems.append(f"column {field.name} is {types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    return problems


def _file_problems(spark: SparkSession, files: list[str], declared: T.StructType, partitions: set[str]) -> list[str]:
    """What is wrong with the schema of each file. Tasks open the files, so many take no longer than few."""
    def check(batches):
        for batch in batches:
            found = []
            for path in batch["path"]:
                store, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
                with store.open_input_file(name) as file:
                    footer = pyarrow.parquet.read_schema(file)
                schema = T.StructType([T.StructField(f.name, from_arrow_type(f.type)) for f in footer])
                found += [f"{problem} in {path}" for problem in _problems(schema, declared, partitions)]
            yield pd.DataFrame({"problem": found}, dtype="object")

    tasks = max(1, min(len(files) // 16, 10 * spark.sparkContext.defaultParallelism))
    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks)
    return [row["problem"] for row in paths.mapInPandas(check, "problem string").limit(MOST_PROBLEMS).collect()]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan ``path`` as table ``name`` with its declared column set and types.

    The Parquet schema of every file is compared with the declaration before
    any data is read; extra columns are dropped, and a missing or mistyped
    column raises ``SchemaMismatch``. Files that haven't changed since they
    passed aren't opened again. In stores that only Spark can open, Spark
    merges the schemas of all files, which finds mistyped columns only.
    """
    declared = SCHEMAS[name]
    files = _files(spark, path)
    key = (name, files)
    exact = _CHECKED.get(key)
    if exact is None:
        opened = len(files) == 1 or urlsplit(files[0][0]).scheme in ARROW_STORES if files else True
        whole = spark.read.option("mergeSchema", not opened).parquet(path)
        problems = _problems(whole.schema, declared)
        if len(files) > 1 and opened:
            partitions = set(re.findall(r"/(\w+)=[^/]*(?=/)", " ".join(f for f, _, _ in files)))
            problems += _file_problems(spark, [f for f, _, _ in files], declared, partitions)
        if problems:
            raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))
        found = {f.name: f.dataType for f in whole.schema.fields}
        exact = all(found[f.name] == f.dataType for f in declared.fields)
        _CHECKED[key] = exact
    if exact:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType) for f in declared.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def resolve_table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """``<name>.parquet`` under ``base_dir`` if present, else the folder ``<name>``.

    Exports arrive as one ``<name>.parquet`` per table; the validated and
    clustered layouts this library writes use a folder per table.
    """
    exported = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(exported)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return exported if fs.exists(path) else f"{base_dir.rstrip('/')}/{name}"


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern a file stream source can watch for table ``name``.

    Stream sources watch directories or globs; the pattern matches the
    table as exported (``<name>.parquet``, a file or a folder) and as this
    library stores it (a folder ``<name>``).
    """
    return f"{base_dir.rstrip('/')}/{{{name},{name}.parquet}}"


class TableSet(Mapping):
    """Tables of one folder by name, each scanned when first looked up."""

    def __init__(self, spark: SparkSession, base_dir: str, names=None):
        self._spark = spark
        self._base_dir = base_dir
        self._names = list(names or SCHEMAS)
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._loaded:
            self._loaded[name] = read_table(
                self._spark, resolve_table_path(self._spark, self._base_dir, name), name)
        return self._loaded[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_tables(spark: SparkSession, base_dir: str, names=None) -> TableSet:
    """Typed scans of the named tables (default: all twelve) under ``base_dir``."""
    return TableSet(spark, base_dir, names)


def link_pairs(owner: DataFrame, name: str) -> DataFrame:
    """Distinct (first, second) pairs from the list column behind link ``name``.

    Null lists and null elements give no pair; a repeated element gives one.
    Elements naming no row are kept (orphan checks report them).
    """
    table, list_col, (first, second) = LINKS[name]
    owner_key = SCHEMAS[table].fields[0].name
    element = second if owner_key == first else first
    exploded = (owner.select(owner_key, F.explode(list_col).alias(element))
                .where(F.col(element).isNotNull()))
    return exploded.select(first, second).distinct()


def authorship_pairs(publication: DataFrame) -> DataFrame:
    """(publication_id, researcher_id) for each distinct author of a publication."""
    return link_pairs(publication, "authorship")


def funder_project_pairs(project: DataFrame) -> DataFrame:
    """(funder_id, project_id) for each distinct funder of a project."""
    return link_pairs(project, "funder_project")


def researcher_lab_pairs(researcher: DataFrame) -> DataFrame:
    """(researcher_id, lab_id) for each distinct lab of a researcher."""
    return link_pairs(researcher, "researcher_lab")


def _ids(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull())


# Publication columns carried along stored authorships.
AUTHORED_ATTRIBUTES = ("title", "publisher", "category", "published_on")

# Resolved relations a bundle can store once (see ``Portfolio.materialized``).
RESOLVED = ("evaluations", "member_pairs", "memberships", "enrolments", "authorships",
            "researcher_lab_pairs", "lab_links", "funder_project_pairs", "funding")


class Portfolio:
    """The portfolio tables plus the resolved relations built from them.

    Raw tables are attributes by name (``p.project``). Resolved relations:

    ``evaluations``  one row per evaluation_id
    ``memberships``  distinct (researcher_id, project_id), both ends exist
    ``member_pairs`` the same with only the researcher checked
    ``enrolments``   distinct (researcher_id, event_id), both ends exist
    ``authorships``  distinct (publication_id, researcher_id), author exists
    ``lab_links``    distinct (researcher_id, lab_id), lab exists
    ``funding``      distinct (funder_id, project_id), funder exists
    """

    def __init__(self, tables: Mapping[str, DataFrame] | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        if isinstance(tables, TableSet):
            tables, loader = {}, tables.__getitem__
        self._tables = dict(tables or {})
        self._loader = loader
        self._authored: DataFrame | None = None

    def __getattr__(self, name: str) -> DataFrame:
        # Tables are loaded on first use, so a query scans only what it reads.
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            if self._loader is None:
                raise AttributeError(f"table {name} was not given")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """Every table, loading those not used yet."""
        return {name: getattr(self, name) for name in SCHEMAS
                if name in self._tables or self._loader is not None}

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Portfolio":
        """A bundle whose tables are read from ``base_dir`` when first used."""
        return cls(read_tables(spark, base_dir))

    def replace(self, **tables: DataFrame) -> "Portfolio":
        """A new bundle with some tables swapped (e.g. after a change job)."""
        merged = dict(self._tables)
        merged.update(tables)
        return Portfolio(merged, self._loader)

    def materialized(self, root: str) -> "Portfolio":
        """A bundle whose resolved relations are stored once under ``root``.

        Jobs that build many datasets from the same tables (nightly run,
        refreshes) read the deduplicated links and evaluations from these
        files instead of re-deriving them from the raw tables for every
        dataset; reading stored files also cuts the lineage a lost
        executor would otherwise replay.
        """
        from scholarlake.sources.store import materialize_many

        frames = {name: getattr(self, name) for name in RESOLVED}
        frames["authored"] = self.authored_with_attributes
        stored = materialize_many(frames, root)
        bundle = Portfolio(self._tables, self._loader)
        bundle._authored = stored.pop("authored")
        bundle.__dict__.update(stored)
        return bundle

    @cached_property
    def authored_with_attributes(self) -> DataFrame:
        """Distinct authorships with the publication's title, publisher, category, date."""
        cols = ["publication_id", *AUTHORED_ATTRIBUTES]
        return (self.publication.select(*cols, F.explode("author_ids").alias("researcher_id"))
                .where(F.col("researcher_id").isNotNull())
                .select("publication_id", "researcher_id", *AUTHORED_ATTRIBUTES)
                .distinct())

    @cached_property
    def evaluations(self) -> DataFrame:
        # Copies of an evaluation_id are whole-row copies, so deduplicating on
        # the id alone keeps exactly one; hashing on the id is skew-free.
        return self.evaluation.dropDuplicates(["evaluation_id"])

    @cached_property
    def member_pairs(self) -> DataFrame:
        """Distinct memberships naming an existing researcher (project unchecked).

        For queries that join ``project`` anyway, which drops pairs naming
        a missing project without another pass over the memberships.
        """
        pairs = self.researcher_project.select("researcher_id", "project_id").distinct()
        return pairs.join(_ids(self.researcher, "researcher_id"), "researcher_id", "left_semi")

    @cached_property
    def memberships(self) -> DataFrame:
        return self.member_pairs.join(_ids(self.project, "project_id"), "project_id", "left_semi")

    @cached_property
    def enrolments(self) -> DataFrame:
        pairs = self.researcher_event.select("researcher_id", "event_id").distinct()
        return (pairs.join(_ids(self.sci_event, "event_id"), "event_id", "left_semi")
                .join(_ids(self.researcher, "researcher_id"), "researcher_id", "left_semi"))

    @cached_property
    def authorship_pairs(self) -> DataFrame:
        return authorship_pairs(self.publication)

    @cached_property
    def authorships(self) -> DataFrame:
        return self.authorship_pairs.join(
            _ids(self.researcher, "researcher_id"), "researcher_id", "left_semi")

    @cached_property
    def researcher_lab_pairs(self) -> DataFrame:
        return researcher_lab_pairs(self.researcher)

    @cached_property
    def lab_links(self) -> DataFrame:
        return self.researcher_lab_pairs.join(_ids(self.lab, "lab_id"), "lab_id", "left_semi")

    @cached_property
    def funder_project_pairs(self) -> DataFrame:
        return funder_project_pairs(self.project)

    @cached_property
    def funding(self) -> DataFrame:
        return self.funder_project_pairs.join(_ids(self.funder, "funder_id"), "funder_id", "left_semi")
