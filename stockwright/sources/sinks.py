"""Output locations and idempotent sinks.

Jobs write under a shared folder that every executor can reach: the given
``out_dir``, or a folder under the session's ``spark.checkpoint.dir``.

Plain Parquet has no transactional update, so every write is either a
whole new table version (deterministic content, overwrite of a path the
job owns) or an append of rows whose key is not yet present.  Keys are
derived from the input, so a rerun of the same job appends nothing.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; set to a new folder if a local session has none."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not (spark.sparkContext.master or "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="stockwright-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


# Version of the output layout (table schemas, stream state and checkpoints).
# A change of layout gets fresh folders instead of meeting incompatible
# files or stream state left by an earlier layout.
LAYOUT_VERSION = 2


def job_dir(spark: SparkSession, job: str, store_dir: str, out_dir: str | None = None) -> str:
    """The output folder of ``job`` for the store at ``store_dir``."""
    if out_dir:
        return out_dir
    token = hashlib.sha1(store_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "stockwright", f"layout{LAYOUT_VERSION}", job, token)


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop(spark, path)
    return fs.exists(jpath)


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written in this session."""
    fs, jpath = _hadoop(spark, path)
    fs.delete(jpath, True)


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What was appended at ``path`` so far; no rows if nothing was."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a whole table version at ``path`` (replacing it) and read it back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def on_days_of(rows: DataFrame, day: str) -> Column:
    """Whether ``day`` is one of the days of ``rows``, as literals that prune partitions.

    An anti-join alone prunes nothing.  The list has one entry per calendar day.
    """
    days = [r[0] for r in rows.select(day).distinct().collect()]
    found = F.col(day).isin([F.lit(d) for d in days if d is not None])
    return found | F.col(day).isNull() if None in days else found


#: Rows that one task sorts at a time, about, where the number of tasks follows the table.
TASK_ROWS = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Shuffle partitions for sorting ``rows``: as the session sets them, but enough for ``TASK_ROWS`` each.

    Counts the rows, which costs little for a stored table.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TASK_ROWS))


def append_new(df: DataFrame, path: str, key: list[str], day: str | None = None,
               sort: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Append one row per ``key`` not yet at ``path``; returns the whole table.

    With ``day`` the table is partitioned by that column, only the days of the new rows
    are read to find known keys, and each task writes a run of days, sorted by ``sort``.
    ``tasks`` states how many share the rows (see :func:`tasks_for`).
    """
    spark = df.sparkSession
    new = (df.repartition(tasks, *key) if tasks else df).dropDuplicates(key)
    if _exists(spark, path):
        known = spark.read.schema(df.schema).parquet(path)
        if day:
            known = known.where(on_days_of(df, day))
        new = new.join(known.select(*key), key, "left_anti").select(*df.columns)
    if day:
        # A stated number of tasks: left to adapt, one task would write many small days.
        n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
        new = new.repartitionByRange(n, day, key[-1]).sortWithinPartitions(day, *sort)
        new.write.mode("append").partitionBy(day).parquet(path)
    else:
        new.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_additions(base: DataFrame, path: str, key: list[str]) -> DataFrame:
    """The stored table ``base`` with the rows that jobs have appended at ``path``."""
    added = read_sink(base.sparkSession, path, base.schema)
    return base.unionByName(added.join(base.select(*key), key, "left_anti"))


class Versions:
    """Numbered versions of a small table that each micro-batch rewrites.

    A batch reads the newest version older than itself and writes its own, so a replayed
    batch starts from the same rows.  Versions written through this object are removed
    once two newer ones exist.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root, []

    def _path(self, n: int) -> str:
        return f"{self.root}/v{n:012d}"

    def numbers(self) -> list[int]:
        """Versions written to the end."""
        fs, root = _hadoop(self.spark, self.root)
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit()
                      and _exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def latest(self, before: int | None = None) -> DataFrame | None:
        found = [n for n in self.numbers() if before is None or n < before]
        return self.spark.read.parquet(self._path(found[-1])) if found else None

    def write(self, df: DataFrame, n: int) -> DataFrame:
        table = write_table(df, self._path(n))
        self.written = [v for v in self.written if v != n] + [n]
        while len(self.written) > 2:
            fs, old = _hadoop(self.spark, self._path(self.written.pop(0)))
            fs.delete(old, True)
        return table
