"""What someone should look into: repeated denied changes, and orders that are late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prefix import blocked_last_before, time_block
from ..functions.timefn import epoch_micros, ts_lit
from .reorders import ACCEPTED, ACTIVE, TERMINAL, classify_status_changes


def change_bursts(denied: DataFrame, gap_minutes: int = 30, min_changes: int = 2) -> DataFrame:
    """Runs of one user's denied changes that follow each other within ``gap_minutes``.

    ``denied`` has one row per change: ``change_id``, ``change_ts``, ``user_name``, ``record_id`` and
    ``machine_name``.  Runs of fewer than ``min_changes`` are left out.  A user's changes are
    looked through in hours, so a user with very many of them is split.
    """
    order = ["change_ts", "change_id"]
    rows = blocked_last_before(denied, ["user_name"], time_block("change_ts"), order, F.col("change_ts"), "_before")
    pause = epoch_micros("change_ts") - epoch_micros("_before")
    first = F.col("_before").isNull() | (pause >= gap_minutes * 60_000_000)
    rows = rows.withColumn("_first", F.when(first, F.col("change_ts")))
    rows = blocked_last_before(rows, ["user_name"], time_block("change_ts"), order, F.col("_first"), "_since")
    return (rows.groupBy("user_name", F.coalesce("_first", "_since").alias("started_at"))
            .agg(F.max("change_ts").alias("ended_at"), F.count("*").alias("denied_changes"),
                 F.countDistinct("record_id").alias("records"), F.countDistinct("machine_name").alias("machines"))
            .where(F.col("denied_changes") >= min_changes))


def late_deliveries(status_changes: DataFrame, reorders: DataFrame, as_of=None) -> DataFrame:
    """Orders that were still active when they fell due before ``as_of``, and how they closed since.

    ``reorders`` is the state before all moves.  Moves are judged as for the order book, in order
    of their time, whatever order they come in.
    """
    due = reorders.where(F.col("expected_delivery") < ts_lit(as_of)).select("order_id", "res_id", "status", "expected_delivery")
    moves = (classify_status_changes(status_changes, reorders).where(F.col("outcome") == ACCEPTED)
             .select("order_id", "_key", "new_status", "changed_at").join(due.select("order_id", "expected_delivery"), "order_id"))
    by_then = F.col("changed_at") <= F.col("expected_delivery")
    closing = ~by_then & F.col("new_status").isin(*TERMINAL) & (F.col("changed_at") <= ts_lit(as_of))
    last = moves.groupBy("order_id").agg(
        F.max_by("new_status", F.when(by_then, F.col("_key"))).alias("_at_due"),
        F.max_by("new_status", F.when(closing, F.col("_key"))).alias("closing_status"),
        F.max(F.when(closing, F.col("changed_at"))).alias("closed_at"))
    return (due.join(last, "order_id", "left").withColumn("status_at_due", F.coalesce("_at_due", "status"))
            .where(F.col("status_at_due").isin(*ACTIVE))
            .select("order_id", "res_id", "expected_delivery", "status_at_due", "closing_status", "closed_at"))
