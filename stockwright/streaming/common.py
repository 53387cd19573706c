"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows with its declared schema.

    ``source`` is a folder (or glob) that receives Parquet files as they
    arrive; files are taken in arrival order.
    """
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def run_to_end(query) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def sub(root: str, name: str) -> str:
    return os.path.join(root, name)


def stream_glob(spark: SparkSession, path: str) -> str:
    """A stream source path for a stored table, be it one file or a folder of files.

    The file source needs a folder or a pattern; a table stored as a single
    Parquet file is matched by a pattern that names just that file.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    head, tail = path.rsplit("/", 1)
    return f"{head}/{tail[:-1]}[{tail[-1]}]"
