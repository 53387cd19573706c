"""Watching the change feed and the order book as rows arrive.

Both streams keep what they have seen in a table of their own and judge it by the batch
rules.  A row that arrives days late is therefore placed where it belongs, where a
watermark would drop it, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.timefn import ts_lit
from ..operators import policy, watch
from ..sources.schemas import SCHEMAS
from ..sources.sinks import append_new, job_dir, read_sink
from ..sources.store import read_table, table_path
from .common import read_stream, run_to_end, stream_glob, sub

DENIED_COLUMNS = "change_id bigint, change_ts timestamp_ntz, user_name string, record_id bigint, machine_name string, day date"
#: One row per order that was found late, with the stream's time when that was noticed.
NOTICES = "order_id bigint, res_id bigint, expected_delivery timestamp_ntz, noticed_at timestamp_ntz"


def _run(stream: DataFrame, process, out_dir: str) -> None:
    run_to_end(stream.writeStream.foreachBatch(process).option("checkpointLocation", sub(out_dir, "_checkpoint"))
               .trigger(availableNow=True).start())


def _schema(spark: SparkSession, columns: str):
    return spark.createDataFrame([], columns).schema


def denied_change_bursts(spark: SparkSession, store_dir: str, gap_minutes: int = 30, min_changes: int = 2,
                         out_dir: str | None = None, source: str | None = None, files_at_a_time: int | None = None) -> DataFrame:
    """Bursts of denied changes per user, from the change feed read as a stream."""
    out, holidays = job_dir(spark, "denied_change_bursts", store_dir, out_dir), read_table(spark, store_dir, "holidays")

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = policy.judge_changes(policy.distinct_changes(batch), holidays).where(F.col("verdict") == policy.DENIED)
        append_new(judged.select("change_id", "change_ts", "user_name", "record_id", "machine_name",
                                 F.to_date("change_ts").alias("day")), sub(out, "denied"), ["change_id"], "day")

    _run(read_stream(spark, source or stream_glob(spark, table_path(store_dir, "row_changes")), "row_changes", files_at_a_time),
         process, out)
    denied = read_sink(spark, sub(out, "denied"), _schema(spark, DENIED_COLUMNS))
    return watch.change_bursts(denied.drop("day"), gap_minutes, min_changes)


def late_delivery_alarms(spark: SparkSession, store_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None,
                         source: str | None = None, files_at_a_time: int | None = None) -> DataFrame:
    """One alarm per order that was not delivered when due, from status moves read as a stream.

    The time of the newest move seen is the stream's clock.  Each micro-batch adds a notice for
    every order that has fallen due by it, with or without moves of its own; the end of the
    watch at ``as_of`` adds the last ones.  The result is judged anew from all moves, so a delivery that was reported late takes its
    alarm back.
    """
    out, book = job_dir(spark, "late_delivery_alarms", store_dir, out_dir), read_table(spark, store_dir, "reorders")

    def moves() -> DataFrame:
        return read_sink(spark, sub(out, "moves"), SCHEMAS["status_changes"])

    def notice(clock) -> None:
        late = watch.late_deliveries(moves().where(F.col("changed_at") <= ts_lit(clock)), book, clock)
        append_new(late.select("order_id", "res_id", "expected_delivery", ts_lit(clock).alias("noticed_at")),
                   sub(out, "notices"), ["order_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, sub(out, "moves"), ["change_id"])
        clock = moves().where(F.col("changed_at") <= ts_lit(as_of)).agg(F.max("changed_at")).first()[0]
        if clock:
            notice(clock)

    _run(read_stream(spark, source or stream_glob(spark, table_path(store_dir, "status_changes")), "status_changes", files_at_a_time),
         process, out)
    notice(as_of)
    return watch.late_deliveries(moves(), book, as_of)


def notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """When each late order was first noticed."""
    return read_sink(spark, sub(out_dir, "notices"), _schema(spark, NOTICES))
