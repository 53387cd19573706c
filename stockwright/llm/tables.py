"""Reading corpus tables and cutting lineage with tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.sinks import remove, shared_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps reread the files, so a lost executor costs no recomputation,
    and the planner knows the table's real size.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


#: Folders of the tables that :func:`kept` has written and somebody still holds.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Removes the files of tables that :func:`kept` wrote, once nothing will be read from them again."""
    for table in tables:
        remove(table.sparkSession, _written.pop(table))
