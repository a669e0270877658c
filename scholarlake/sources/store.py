"""Stored datasets: materialize, versioned publish, read-current, row diff.

A dashboard dataset lives under ``<root>/<name>/version=<v>/``. A version
becomes visible only once Spark's output committer has written its
``_SUCCESS`` marker, i.e. after every task's files are in place, and readers
always pick the highest complete version. So a reader sees the previous or
the new version, never a partial one, and a failed refresh leaves the
previous version current. Rewriting the same version (a restarted run)
replaces it with identical content.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in this run."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset was fully written at ``path``."""
    fs, _ = file_system(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}"))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    Reading back cuts the lineage: later steps and retries start from the
    stored files instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_many(frames: dict[str, DataFrame], root: str,
                     parallelism: int = 4) -> dict[str, DataFrame]:
    """``materialize`` each frame at ``root/<name>``, a few at a time."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(materialize, df, f"{root.rstrip('/')}/{name}")
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/version={version}"


def publish(df: DataFrame, root: str, name: str, version: str,
            skip_complete: bool = False) -> str:
    """Store ``df`` as ``version`` of dataset ``name``; return its path.

    With ``skip_complete`` a version already fully written is left as is,
    which lets a restarted job finish only the datasets it had not done.
    """
    path = version_path(root, name, version)
    if skip_complete and is_complete(df.sparkSession, path):
        return path
    df.write.mode("overwrite").parquet(path)
    return path


def publish_many(frames: dict[str, DataFrame], root: str, version: str,
                 skip_complete: bool = False, parallelism: int = 4) -> dict[str, str]:
    """Publish several independent datasets as ``version``, a few at a time.

    Each dataset is its own Spark job; running a handful concurrently keeps
    the cluster busy while small jobs finish. Returns name -> path.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(publish, df, root, name, version, skip_complete)
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def _age(version: str) -> tuple[list[int], str]:
    """Sorts versions by the numbers in them, so run 10 follows run 9."""
    return [int(n) for n in re.findall(r"\d+", version)], version


def _finished(root: str, job: str, version: str) -> str:
    return f"{root.rstrip('/')}/_finished/{job}/{version}"


def open_run(spark: SparkSession, root: str, job: str, day: str) -> str:
    """The version that a run of ``job`` for ``day`` writes.

    It is the first one not marked finished: a run that stopped is resumed,
    and after a finished one a new version begins.
    """
    n = 0
    fs, _ = file_system(spark, root)
    while fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_finished(root, job, f"{day}-{n}"))):
        n += 1
    return f"{day}-{n}"


def finish_run(spark: SparkSession, root: str, job: str, version: str) -> None:
    """Mark a version finished once all its datasets are stored."""
    fs, path = file_system(spark, _finished(root, job, version))
    fs.create(path, True).close()


def complete_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Fully written versions of dataset ``name``, oldest first."""
    fs, base = file_system(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        child = status.getPath().getName()
        if child.startswith("version=") and is_complete(spark, f"{root.rstrip('/')}/{name}/{child}"):
            found.append(child[len("version="):])
    return sorted(found, key=_age)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The highest fully written version of dataset ``name``."""
    versions = complete_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.parquet(version_path(root, name, versions[-1]))


def row_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to delete and insert that turn ``old`` into ``new``.

    Rows compare on all columns with null equal to null (EXCEPT ALL), so
    old minus the deletes plus the inserts equals new.
    """
    cols = old.columns
    deletes = old.exceptAll(new.select(cols)).select(F.lit("delete").alias("change"), *cols)
    inserts = new.select(cols).exceptAll(old).select(F.lit("insert").alias("change"), *cols)
    return deletes.unionByName(inserts)
