"""Streaming stock monitor: balances and automatic orders over a stream of usage requests.

Requests arrive in any order, up to ``lateness`` behind the newest one seen.  Each
micro-batch stores its requests by day and then posts those older than that: no request
still to come can sort before them.  They go through the batch posting, which splits a busy
resource by hour, from the balances the micro-batch before has saved.  So the outcomes equal
those of one posting over all requests, whatever the order of arrival.

A request that comes after its time was posted goes to ``late_requests``.  Balances are
saved per micro-batch and sinks append only unknown keys, so a restart repeats nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefn import ts_lit
from ..operators import ledger, postings, reorders
from ..sources.schemas import SCHEMAS
from ..sources.sinks import Versions, append_new, job_dir, on_days_of, read_sink
from ..sources.store import read_table, table_path
from .common import read_stream, run_to_end, stream_glob, sub

LATENESS = timedelta(days=3, hours=1)

DAY = T.StructField("day", T.DateType())
REQUESTS = T.StructType([*SCHEMAS["usage_requests"].fields, DAY])
OUTCOMES = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("res_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("balance_after", T.DecimalType(20, 2)),
    T.StructField("below_threshold", T.BooleanType()), DAY])


class StockMonitor:
    """The monitor's tables under ``out_dir`` and the steps that move them on."""

    def __init__(self, spark: SparkSession, resources: DataFrame, orders: DataFrame,
                 usage_log: DataFrame, out_dir: str, lateness: timedelta = LATENESS):
        self.spark, self.out, self.lateness = spark, out_dir, lateness
        self.resources, self.orders, self.usage_log = resources, orders, usage_log
        self.balances = Versions(spark, sub(out_dir, "balances"))
        self.posted = Versions(spark, sub(out_dir, "postings"))

    def start(self, source: str, max_files_per_trigger: int | None = None):
        stream = read_stream(self.spark, source, "usage_requests", max_files_per_trigger)
        return (stream.writeStream.foreachBatch(self._take)
                .option("checkpointLocation", sub(self.out, "_checkpoint")).start())

    def outcomes(self) -> DataFrame:
        return read_sink(self.spark, sub(self.out, "outcomes"), OUTCOMES).drop("day")

    def automatic_orders(self) -> DataFrame:
        """Automatic orders with the requests that caused them; those too large to order have no quantity."""
        return self.spark.read.parquet(sub(self.out, "auto_orders"))

    def audit_rows(self) -> DataFrame:
        return read_sink(self.spark, sub(self.out, "audit_log_additions"), T.StructType([*SCHEMAS["audit_log"].fields, DAY])).drop("day")

    def late_requests(self) -> DataFrame:
        return read_sink(self.spark, sub(self.out, "late_requests"), REQUESTS).drop("day")

    def close(self) -> None:
        """Post every stored request: the input has ended."""
        newest = self._requests().agg(F.max("requested_at")).first()[0]
        if newest is not None:
            # Even versions belong to micro-batches, the odd one after them to the close.
            last = self.balances.numbers()[-1]
            self._post(last + 1 - last % 2, newest + timedelta(microseconds=1))

    def _requests(self) -> DataFrame:
        return read_sink(self.spark, sub(self.out, "requests"), REQUESTS)

    def _balances(self, version: int) -> tuple[DataFrame, datetime | None]:
        """Balances before ``version``, and the time up to which requests are posted."""
        saved = self.balances.latest(before=version)
        if saved is not None:
            return saved, saved.agg(F.max("posted_until")).first()[0]
        active = reorders.active_order_resources(self.orders).withColumn("ordered", F.lit(True))
        opening = (self.resources.select("res_id", "stock_level", "threshold")
                   .join(active, "res_id", "left").fillna(False, ["ordered"])
                   .withColumn("posted_until", F.lit(None).cast("timestamp_ntz")))
        return opening, None

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        version = 2 * (batch_id + 1)
        until = self._balances(version)[1]
        rows = (batch.dropDuplicates(["request_id"])
                .withColumn("day", F.to_date("requested_at")).persist())
        late = F.lit(False) if until is None else F.col("requested_at") < ts_lit(until)
        append_new(rows.where(~late), sub(self.out, "requests"), ["request_id"], "day")
        if until is not None:
            behind = rows.where(late)
            known = self._requests().where(on_days_of(behind, "day")).select("request_id")
            append_new(behind.join(known, "request_id", "left_anti").select(*rows.columns),
                       sub(self.out, "late_requests"), ["request_id"], "day")
        newest = rows.agg(F.max("requested_at")).first()[0]
        rows.unpersist()
        if newest is not None:
            final = newest - self.lateness
            self._post(version, final if until is None else max(until, final))

    def _post(self, version: int, until: datetime) -> None:
        """Post the stored requests before ``until`` that no earlier version has posted."""
        balances, since = self._balances(version)
        ready = self._requests().where((F.col("day") <= F.lit(until.date()))
                                       & (F.col("requested_at") < ts_lit(until)))
        if since is not None:
            ready = ready.where((F.col("day") >= F.lit(since.date()))
                                & (F.col("requested_at") >= ts_lit(since)))
        detail = self.posted.write(ledger.post_usage_detail(ready, balances), version)
        posting = ledger.apply_postings(detail, balances)
        days = detail.select("request_id", "day")
        append_new(posting.outcomes.join(days, "request_id").select(*OUTCOMES.names),
                   sub(self.out, "outcomes"), ["request_id"], "day")
        # An order's rate counts the usage posted so far.
        usage = append_new(posting.usage_rows.withColumn("day", F.to_date("date_used")),
                           sub(self.out, "usage_log_additions"), ["log_id"], "day")
        crossings = postings.first_crossings(detail, balances.where("ordered"))
        orders = postings.automatic_orders(
            crossings, self.usage_log.unionByName(usage.drop("day")), self.resources).persist()
        append_new(orders, sub(self.out, "auto_orders"), ["order_id"])
        append_new(orders.where("quantity is not null").select(*SCHEMAS["reorders"].names),
                   sub(self.out, "reorders_additions"), ["order_id"])
        audit = postings.audit_rows(detail, orders, self.resources)
        append_new(audit.withColumn("day", F.to_date("operation_date")),
                   sub(self.out, "audit_log_additions"), ["audit_id"], "day")
        raised = orders.select("res_id", F.lit(True).alias("raised"))
        self.balances.write(
            posting.snapshot.join(raised, "res_id", "left")
            .withColumn("ordered", F.col("ordered") | F.col("raised").isNotNull())
            .withColumn("posted_until", ts_lit(until)).select(*balances.columns), version)
        orders.unpersist()


def _monitored(spark: SparkSession, job: str, store_dir: str, out_dir: str | None, source: str | None) -> StockMonitor:
    """The monitor after the end of the store's usage requests."""
    monitor = StockMonitor(spark, read_table(spark, store_dir, "resources"), read_table(spark, store_dir, "reorders"),
                           read_table(spark, store_dir, "usage_log"), job_dir(spark, job, store_dir, out_dir))
    run_to_end(monitor.start(source or stream_glob(spark, table_path(store_dir, "usage_requests"))))
    monitor.close()
    return monitor


def stream_stock_monitor(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Stream the store's usage requests through the monitor to the end of input."""
    return _monitored(spark, "stream_stock_monitor", store_dir, out_dir, source).outcomes()


def stream_stock_monitor_orders(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                                source: str | None = None) -> DataFrame:
    """The automatic orders that the monitor raises where posted usage takes stock below its threshold."""
    orders = _monitored(spark, "stream_stock_monitor_orders", store_dir, out_dir, source).automatic_orders()
    return orders.where("quantity is not null").select("res_id", "request_id", "quantity", "order_date", "expected_delivery",
                                                       "status", "approved_by", "supplier_id")


def stream_stock_monitor_audit(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                               source: str | None = None) -> DataFrame:
    """The monitor's audit rows for posting outcomes and automatic orders, without those of stock updates."""
    rows = _monitored(spark, "stream_stock_monitor_audit", store_dir, out_dir, source).audit_rows()
    return rows.where("operation_type != 'UPDATE'").select(
        postings.audited_request("audit_id").alias("request_id"), "table_name", "operation_type", "operation_date",
        "old_values", "new_values", "status", "error_message")
