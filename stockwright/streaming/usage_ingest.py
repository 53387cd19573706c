"""Continuous usage ingest with the same final table as the batch ingest.

Each micro-batch is judged by the batch rules, de-duplicated within itself,
and appended where the sinks do not hold its ids yet.  Only the days the
batch touches are read for that, and it makes a replayed micro-batch (after a
failure or a restart) append nothing: the sinks are exactly-once without a
state store that grows with every id ever seen.  Late rows are never
dropped, however far behind they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..sources.schemas import SCHEMAS
from ..sources.sinks import append_new, job_dir, tasks_for
from ..sources.store import read_table, table_path
from .common import read_stream, run_to_end, stream_glob, sub


def start(spark: SparkSession, source: str, resources: DataFrame, out_dir: str,
          max_files_per_trigger: int | None = None, trigger_once: bool = True):
    def process(batch: DataFrame, batch_id: int) -> None:
        # The first batch may hold a whole backlog.
        n = tasks_for(batch)
        judged = ingest.judge_usage_rows(batch.repartition(n, "log_id").dropDuplicates(["log_id"]), resources).persist()
        good = judged.where(F.col("reason").isNull()).drop("reason")
        bad = judged.where(F.col("reason").isNotNull())
        append_new(good, sub(out_dir, "usage_log"), ["log_id"], "usage_day",
                   sort=("res_id", "date_used"), tasks=n)
        append_new(bad, sub(out_dir, "quarantine"), ["log_id"], "usage_day")
        judged.unpersist()

    stream = read_stream(spark, source, "usage_log", max_files_per_trigger)
    w = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", sub(out_dir, "_checkpoint")))
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start()


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType(list(SCHEMAS["usage_log"].fields)
                          + [T.StructField("usage_day", T.DateType())])
    return spark.read.schema(schema).parquet(sub(out_dir, "usage_log"))


def usage_stream_ingest(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Stream the store's usage rows through the ingest and return the final table."""
    out = job_dir(spark, "usage_stream_ingest", store_dir, out_dir)
    q = start(spark, source or stream_glob(spark, table_path(store_dir, "usage_log")),
              read_table(spark, store_dir, "resources"), out)
    run_to_end(q)
    return result(spark, out)
