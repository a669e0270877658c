"""Shared-storage helpers: staged tables and files that tasks write or read."""

from __future__ import annotations

import re

import pyarrow.fs
from pyspark.sql import DataFrame


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it reread: computed once, no lineage.

    The files lie in shared storage, so losing an executor loses nothing.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store that holds ``path`` (local, HDFS, S3, GCS) and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def create(path: str, compression: str | None = None):
    """Open ``path`` for writing, making its folder."""
    fs, name = file_system(path)
    fs.create_dir(name.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(name, compression=compression)


def random_access(path: str):
    """Open ``path`` for reads at any place: memory-mapped where it is local."""
    fs, name = file_system(path)
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        return pyarrow.memory_map(name)
    return fs.open_input_file(name)
