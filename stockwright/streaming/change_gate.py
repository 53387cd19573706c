"""Continuous calendar gate over the row change feed.

Each change is judged by its own ``change_ts``, so a late change gets the
same verdict as in the batch job.  Micro-batches are de-duplicated within
themselves and compared with what the sinks hold for the same days, so replays after a restart add nothing; violation and audit rows carry
ids derived from ``change_id`` and are appended the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, policy, reorders
from ..sources.sinks import Versions, append_new, job_dir
from ..sources.store import read_table, table_path
from .common import read_stream, run_to_end, stream_glob, sub


FIRST = "first_crossings"


def _update_first_crossings(versions: Versions, judged: DataFrame, batch_id: int,
                            reorders_df: DataFrame, resources: DataFrame,
                            usage_log: DataFrame) -> None:
    """Write the first crossing per resource (with its audit row) as of this batch.

    A late change can move a resource's first crossing earlier, so these rows
    are kept as a small versioned table (one row per resource) rather than
    appended: each micro-batch writes the version named by its batch id from
    the latest earlier version, and a replayed batch rewrites its own version.
    """
    old = versions.latest(before=batch_id)
    new = reorders.first_crossings(reorders.threshold_crossings(judged), reorders_df)
    key = F.struct("change_ts", "change_id")
    if old is not None:
        cand = (old.select("res_id", "change_ts", "change_id").unionByName(
            new.select("res_id", "change_ts", "change_id")))
        best = cand.groupBy("res_id").agg(F.min(key).alias("_k")).select(
            "res_id", F.col("_k.change_ts").alias("change_ts"),
            F.col("_k.change_id").alias("change_id"))
        kept = old.join(best, ["res_id", "change_ts", "change_id"], "left_semi")
        changed = best.join(old.select("res_id", "change_id"), ["res_id", "change_id"],
                            "left_anti")
    else:
        kept, changed = None, new.select("res_id", "change_ts", "change_id")
    fresh = new.join(changed, ["res_id", "change_ts", "change_id"], "left_semi")
    sized = reorders.auto_reorder_from(fresh, reorders_df, resources, usage_log)
    rows = audit.with_audit_id(audit.auto_reorder_audit_from(sized, judged))
    table = (rows.select("audit_id", *audit.AUDIT_OUT_COLUMNS)
             .join(sized.select("change_id", "res_id", "change_ts"), "change_id", "inner"))
    if kept is not None:
        table = kept.unionByName(table)
    versions.write(table, batch_id)


def auto_reorder_audit(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """AUTO_REORDER audit rows of the latest first-crossing version, if any."""
    table = Versions(spark, sub(out_dir, FIRST)).latest()
    return None if table is None else table.select("audit_id", *audit.AUDIT_OUT_COLUMNS)


def start(spark: SparkSession, source: str, holidays: DataFrame, out_dir: str,
          max_files_per_trigger: int | None = None, trigger_once: bool = True,
          reorders_df: DataFrame | None = None, resources: DataFrame | None = None,
          usage_log: DataFrame | None = None):
    """Start the gate.  With the order book, resources and usage log given it also
    keeps the AUTO_REORDER audit rows of first threshold crossings."""
    first = Versions(spark, sub(out_dir, FIRST))

    def process(batch: DataFrame, batch_id: int) -> None:
        ch = batch.dropDuplicates(["change_id"]).withColumn("change_day", F.to_date("change_ts"))
        judged = policy.judge_changes(ch, holidays).persist()
        gate = judged.select(*policy.GATE_COLUMNS, "change_day")
        append_new(gate, sub(out_dir, "gate"), ["change_id"], "change_day")
        viol = policy.violations_from(judged).withColumn("day", F.to_date("violation_date"))
        append_new(viol, sub(out_dir, "security_violations"), ["violation_id"], "day")
        rows = audit.with_audit_id(audit.change_audit_rows(judged))
        rows = rows.select("audit_id", *audit.AUDIT_OUT_COLUMNS,
                           F.to_date("operation_date").alias("day"))
        append_new(rows, sub(out_dir, "audit_rows"), ["audit_id"], "day")
        if reorders_df is not None:
            _update_first_crossings(first, judged, batch_id, reorders_df, resources, usage_log)
        judged.unpersist()

    stream = read_stream(spark, source, "row_changes", max_files_per_trigger)
    w = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", sub(out_dir, "_checkpoint")))
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start()


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("change_id", T.LongType()), T.StructField("table_name", T.StringType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("change_ts", T.TimestampNTZType()),
        T.StructField("restriction", T.StringType()), T.StructField("verdict", T.StringType()),
        T.StructField("error_code", T.IntegerType()), T.StructField("change_day", T.DateType())])
    return spark.read.schema(schema).parquet(sub(out_dir, "gate")).select(*policy.GATE_COLUMNS)


def change_stream_gate(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                       source: str | None = None) -> DataFrame:
    """Stream the store's change feed through the gate and return every verdict."""
    out = job_dir(spark, "change_stream_gate", store_dir, out_dir)
    q = start(spark, source or stream_glob(spark, table_path(store_dir, "row_changes")),
              read_table(spark, store_dir, "holidays"), out,
              reorders_df=read_table(spark, store_dir, "reorders"),
              resources=read_table(spark, store_dir, "resources"),
              usage_log=read_table(spark, store_dir, "usage_log"))
    run_to_end(q)
    return result(spark, out)


