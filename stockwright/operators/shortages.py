"""Shortages: when work had to do without a resource, and which reorder point would have avoided it."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import LEAD_DAYS, cents, from_cents
from ..functions.prefix import blocked_running_sum, time_block
from . import ledger, replay
from .demand import is_real
from .forecast import reorder_quantity
from .usage_stats import distinct_usage

#: Shares of today's reorder point to try.
FACTORS = (Decimal("0.5"), Decimal("1"), Decimal("1.5"), Decimal("2"))
#: Resources simulated at once; bounds the memory of a task.
ROWS_AT_ONCE = 2000


def receipts_and_refusals(events: DataFrame) -> DataFrame:
    """The replayed ``events`` that begin or end a shortage: what adds stock, and draws refused for lack of it."""
    receipt = (F.col("kind") == replay.CREDIT) & (F.col("qty") > 0)
    refusal = (F.col("kind") == replay.USAGE) & (F.col("reason") == ledger.INSUFFICIENT_STOCK)
    return events.where(receipt | refusal).select("res_id", "ts", "kind", "id", "line", "qty")


def stockout_incidents(shortage_events: DataFrame, usage_requests: DataFrame) -> DataFrame:
    """One row per resource and stretch between two receipts in which draws were refused.

    ``shortage_events`` come from :func:`receipts_and_refusals`.  An incident ends with the next
    receipt (``ended_at`` is null if none follows).  Receipts are counted in hour blocks, so a busy
    resource is spread over many tasks.
    """
    receipt = F.col("kind") == replay.CREDIT
    counted = blocked_running_sum(shortage_events, ["res_id"], time_block("ts"), ["ts", "kind", "id", "line"],
                                  receipt.cast("long"), "receipts")
    asked = usage_requests.dropDuplicates(["request_id"]).select(
        F.lit(replay.USAGE).alias("kind"), F.col("request_id").alias("id"),
        F.nullif(F.lower(F.trim("department")), F.lit("")).alias("department"))
    # A receipt closes the stretch before it.
    stretch = F.when(receipt, F.col("receipts") - 1).otherwise(F.col("receipts"))
    first = F.min(F.when(~receipt, F.struct("ts", "id")))
    return (counted.withColumn("stretch", stretch).join(asked, ["kind", "id"], "left").groupBy("res_id", "stretch")
            .agg(first.alias("first"), F.max(F.when(receipt, F.col("ts"))).alias("ended_at"), F.count_if(~receipt).alias("refusals"),
                 F.sum(F.when(~receipt, F.col("qty"))).alias("refused"), F.countDistinct("department").alias("departments"))
            .where("refusals > 0")
            .select("res_id", F.col("first.id").alias("first_request_id"), F.col("first.ts").alias("started_at"), "ended_at",
                    "refusals", from_cents("refused").alias("refused_quantity"), "departments"))


def simulate(stock: np.ndarray, reorder_point: np.ndarray, quantity: np.ndarray, demand: np.ndarray,
             lead_days: int = LEAD_DAYS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Orders, days short, quantity short and summed closing stocks of many resources at several reorder points.

    Whole numbers throughout: ``stock`` and ``quantity`` have one entry a resource, ``demand`` one row a
    resource and one column a day, ``reorder_point`` one column for each point to try.
    Each day an order due arrives, demand is drawn as far as stock goes, and a new order is
    placed below the reorder point unless one is open.
    """
    held = np.repeat(stock[:, None], reorder_point.shape[1], axis=1)
    due = np.full(held.shape, -1)
    orders, short_days, short, stock_days = (np.zeros(held.shape, np.int64) for _ in range(4))
    for day, wanted in enumerate(demand.T):
        arrived = due == day
        held += np.where(arrived, quantity[:, None], 0)
        due[arrived] = -1
        drawn = np.minimum(held, wanted[:, None])
        missing = wanted[:, None] - drawn
        held -= drawn
        short += missing
        short_days += missing > 0
        placed = (held < reorder_point) & (due < 0) & (quantity[:, None] > 0)
        due[placed] = day + lead_days
        orders += placed
        stock_days += held
    return orders, short_days, short, stock_days


def simulate_reorder_points(resources: DataFrame, usage_log: DataFrame, first_day: date, last_day: date,
                            factors: tuple[Decimal, ...] = FACTORS, as_of=None) -> DataFrame:
    """What each of ``factors`` times the threshold would have meant for every resource's past demand.

    ``chosen`` marks the factor with the least quantity short, then the least stock held, then the
    lowest.  Demand is summed per day before a resource's days meet in one row, which has at most
    one entry a day.
    """
    days = (last_day - first_day).days + 1
    hundredths = np.array([int(f * 100) for f in factors])
    day = F.to_date("date_used")
    usage = distinct_usage(usage_log.select("log_id", "res_id", "date_used", "quantity_used").where(is_real()))
    demand = (usage.where(day.between(F.lit(first_day), F.lit(last_day)))
              .groupBy("res_id", F.datediff(day, F.lit(first_day)).alias("day"))
              .agg(cents(F.sum("quantity_used")).cast("long").alias("used"))
              .groupBy("res_id").agg(F.collect_list("day").alias("days"), F.collect_list("used").alias("used")))
    rows = (resources.select("res_id", F.greatest(cents("stock_level").cast("long"), F.lit(0)).alias("stock"),
                             cents("threshold").cast("long").alias("threshold"))
            .join(reorder_quantity(resources, usage_log, as_of), "res_id").join(demand, "res_id", "left")
            .withColumn("days", F.coalesce("days", F.array().cast("array<int>")))
            .withColumn("used", F.coalesce("used", F.array().cast("array<bigint>"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                stock, threshold, quantity = (batch.column(c).to_numpy() for c in ("stock", "threshold", "reorder_qty"))
                wanted, lists = np.zeros((len(batch), days), np.int64), batch.column("days")
                row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
                wanted[row, lists.flatten().to_numpy()] = batch.column("used").flatten().to_numpy()
                # Stock is in whole cents: it is below a fraction of a cent if it is below the next whole one.
                point = -(-threshold[:, None] * hundredths // 100)
                orders, short_days, short, held = simulate(stock, point, quantity * 100, wanted)
                order = np.lexsort((np.broadcast_to(hundredths, short.shape), held, short), axis=1)
                chosen = np.arange(len(factors)) == order[:, :1]
                yield pa.record_batch({
                    "res_id": pa.array(np.repeat(batch.column("res_id").to_numpy(), len(factors))),
                    "factor": pa.array(np.tile(hundredths, len(batch))), "orders": pa.array(orders.ravel()),
                    "short_days": pa.array(short_days.ravel()), "short": pa.array(short.ravel()),
                    "held": pa.array(held.ravel()), "chosen": pa.array(chosen.ravel())})

    found = rows.select("res_id", "stock", "threshold", "reorder_qty", "days", "used").mapInArrow(
        run, "res_id long, factor long, orders long, short_days long, short long, held long, chosen boolean")
    return found.select("res_id", from_cents("factor", "decimal(4,2)").alias("factor"), "orders", "short_days",
                        from_cents("short", "decimal(22,2)").alias("short_quantity"),
                        from_cents("held", "decimal(25,2)").alias("stock_days"), "chosen")
