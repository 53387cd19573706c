"""Replenishment replay: usage, reorders, status moves and deliveries in time order.

Every movement of a resource becomes an event ``(res_id, ts, kind, id, line)``:

* kind 0, order activity: an accepted status move that opens or closes an
  active order (from the status machine, which never depends on stock);
* kind 1, credit: a bulk-delivery line or an order accepted into Delivered;
* kind 2, usage: a usage request, posted with the overdraft check.

Events of a resource are folded in ``(ts, kind, id, line)`` order, so at equal
times order activity is applied first, then receipts, then usage.  When an
accepted usage takes the balance from at or above the threshold to below it
while the resource has no active order, the fold raises an automatic
Pending order, which stays active for the rest of the replay.  As in the
posting, hour blocks that cannot reject a debit run as running sums and only
the rest is folded over sorted Arrow batches with constant state.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import cents, from_cents
from ..functions.prefix import time_block
from . import ledger, postings, reorders

ACTIVITY, CREDIT, USAGE = 0, 1, 2


def _events(resources, reorders_df, usage_requests, status_changes, deliveries, as_of, classified=None):
    usage = usage_requests.dropDuplicates(["request_id"]).select(
        "res_id", F.col("requested_at").alias("ts"), F.lit(USAGE).alias("kind"),
        F.col("request_id").alias("id"), cents("quantity_used").cast("long").alias("qty"),
        F.lit(0).alias("delta"))
    lines = ledger.delivery_lines(deliveries, resources, checked=True, as_of=as_of).where("ok")
    recv = lines.select("res_id", F.col("delivered_at").alias("ts"), F.lit(CREDIT).alias("kind"),
                        F.col("batch_id").alias("id"), F.col("pos").cast("long").alias("line"),
                        cents("quantity").cast("long").alias("qty"), F.lit(0).alias("delta"))
    c = classified if classified is not None else reorders.classify_status_changes(status_changes, reorders_df)
    acc = c.where(F.col("outcome") == reorders.ACCEPTED)
    deliv = acc.where(F.col("new_status") == "Delivered").select(
        "res_id", F.col("changed_at").alias("ts"), F.lit(CREDIT).alias("kind"),
        (-F.col("change_id")).alias("id"), cents("quantity").cast("long").alias("qty"),
        F.lit(0).alias("delta"))
    moves = reorders.status_change_outcomes(c).where(F.col("outcome") == reorders.ACCEPTED)
    moves = moves.join(c.select("change_id", "res_id", "changed_at"), "change_id", "inner")
    was = F.col("status_before").isin(*reorders.ACTIVE).cast("int")
    now = F.col("status_after").isin(*reorders.ACTIVE).cast("int")
    activity = moves.where(was != now).select(
        "res_id", F.col("changed_at").alias("ts"), F.lit(ACTIVITY).alias("kind"),
        F.col("change_id").alias("id"), F.lit(None).cast("long").alias("qty"),
        (now - was).alias("delta"))
    others = usage.unionByName(deliv).unionByName(activity).withColumn("line", F.lit(0).cast("long"))
    return others.unionByName(recv)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = object()
    bal = active = 0
    for b in batches:
        cols = {n: b.column(n).to_pylist() for n in ("res_id", "kind", "qty", "delta", "open",
                                                    "thr", "active0")}
        reasons, balances, autos = [], [], []
        for i, r in enumerate(cols["res_id"]):
            if r != current:
                current, bal, active = r, cols["open"][i], cols["active0"][i]
            kind, q = cols["kind"][i], cols["qty"][i]
            reason, auto = None, False
            if kind == ACTIVITY:
                active += cols["delta"][i]
            elif kind == CREDIT:
                bal += q
            elif q is None or q <= 0:
                reason = ledger.INVALID_QUANTITY
            elif q > bal:
                reason = ledger.INSUFFICIENT_STOCK
            else:
                before = bal
                bal -= q
                thr = cols["thr"][i]
                if before >= thr > bal and active <= 0:
                    auto, active = True, active + 1
            reasons.append(reason)
            balances.append(bal)
            autos.append(auto)
        yield pa.RecordBatch.from_arrays(
            list(b.columns) + [pa.array(reasons, pa.string()), pa.array(balances, pa.int64()),
                               pa.array(autos, pa.bool_())],
            names=list(b.schema.names) + ["reason", "balance", "auto_order"])


def replay_events(resources: DataFrame, reorders_df: DataFrame, usage_requests: DataFrame,
                  status_changes: DataFrame, deliveries: DataFrame, as_of=None,
                  partitions: int | None = None, classified: DataFrame | None = None) -> DataFrame:
    """Every event of known resources with its outcome and the balance after it.

    ``classified`` holds the status moves as already judged, if they are.

    While no debit has been rejected, a debit is accepted exactly when the
    balance after it stays at or above zero, so in hour blocks where that
    holds throughout, balances are a blocked running sum.  At most one
    automatic order per resource can arise (it stays active), and in those
    blocks it is the first crossing without an active order: an aggregate.
    From a resource's first block that could reject a debit, its events go
    through the ordered fold, which starts from the exact balance and order
    state left by the blocks before.
    """
    res = resources.select("res_id", cents("stock_level").cast("long").alias("open"),
                           cents("threshold").cast("long").alias("thr"))
    act = (reorders_df.where(F.col("status").isin(*reorders.ACTIVE)).groupBy("res_id")
           .agg(F.count(F.lit(1)).cast("long").alias("active0")))
    ev = (_events(resources, reorders_df, usage_requests, status_changes, deliveries, as_of, classified)
          .join(res, "res_id", "inner").join(act, "res_id", "left")
          .withColumn("active0", F.coalesce(F.col("active0"), F.lit(0).cast("long"))))
    kind, qty = F.col("kind"), F.col("qty")
    valid_use = (kind == USAGE) & qty.isNotNull() & (qty > 0)
    ev = (ev.withColumn("_blk", time_block("ts"))
          .withColumn("_v", F.when(kind == CREDIT, qty).when(valid_use, -qty).otherwise(F.lit(0)))
          .withColumn("_d", F.when(kind == ACTIVITY, F.col("delta")).otherwise(F.lit(0))))
    order = ["ts", "kind", "id", "line"]
    wb = (Window.partitionBy("res_id", "_blk").orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ev = ev.withColumn("_net", F.sum("_v").over(wb)).withColumn("_act", F.sum("_d").over(wb))
    blocks = ev.groupBy("res_id", "_blk").agg(
        F.sum("_v").alias("_bn"), F.sum("_d").alias("_ba"),
        F.min(F.when(valid_use, F.col("_net"))).alias("_bmin"),
        F.first("open").alias("_open"), F.first("active0").alias("_a0"))
    prev = Window.partitionBy("res_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("res_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (blocks
              .withColumn("_carry", F.col("_open") + F.coalesce(F.sum("_bn").over(prev), F.lit(0)))
              .withColumn("_acarry", F.col("_a0") + F.coalesce(F.sum("_ba").over(prev), F.lit(0))))
    ok = F.coalesce(F.col("_carry") + F.col("_bmin") >= 0, F.lit(True)).cast("int")
    blocks = blocks.withColumn("_covered", F.min(ok).over(upto) == 1)
    ev = ev.join(blocks.select("res_id", "_blk", "_carry", "_acarry", "_covered"),
                 ["res_id", "_blk"], "inner")

    cov = ev.where("_covered")
    bal = F.col("_carry") + F.col("_net")
    cov = cov.withColumn("balance", bal).withColumn(
        "reason", F.when((kind == USAGE) & ~valid_use, F.lit(ledger.INVALID_QUANTITY)))
    crossing = valid_use & (bal + qty >= F.col("thr")) & (F.col("thr") > bal)
    candidate = crossing & (F.col("_acarry") + F.col("_act") <= 0)
    first_auto = (cov.where(candidate).groupBy("res_id")
                  .agg(F.min(F.struct(*order)).alias("_first")))
    cov = cov.join(first_auto, "res_id", "left").withColumn(
        "auto_order", F.coalesce(F.struct(*order) == F.col("_first"), F.lit(False)))

    tail_start = (blocks.where(~F.col("_covered")).groupBy("res_id")
                  .agg(F.min(F.struct("_blk", "_carry", "_acarry")).alias("_t"))
                  .select("res_id", F.col("_t._carry").alias("_tc"),
                          F.col("_t._acarry").alias("_ta")))
    tail = (ev.where(~F.col("_covered")).join(tail_start, "res_id", "inner")
            .join(first_auto, "res_id", "left")
            .withColumn("open", F.col("_tc"))
            .withColumn("active0", F.col("_ta")
                        + F.when(F.col("_first").isNotNull(), F.lit(1)).otherwise(F.lit(0))))
    base = ["res_id", "ts", "kind", "id", "line", "qty", "delta", "open", "thr", "active0"]
    n = partitions or int(resources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tail = (tail.select(*base).repartition(n, "res_id")
            .sortWithinPartitions("res_id", *order))
    schema = T.StructType(list(tail.schema.fields) + [
        T.StructField("reason", T.StringType()), T.StructField("balance", T.LongType()),
        T.StructField("auto_order", T.BooleanType())])
    folded = tail.mapInArrow(_fold, schema)
    covered = cov.select(*base, "reason", F.col("balance").cast("long"), "auto_order")
    return covered.unionByName(folded)


def replenishment_replay(resources: DataFrame, reorders_df: DataFrame, usage_requests: DataFrame,
                         status_changes: DataFrame, deliveries: DataFrame, as_of=None) -> DataFrame:
    """Per resource: opening and closing stock, postings, receipts and reorders."""
    return stock_totals(replay_events(resources, reorders_df, usage_requests, status_changes,
                                      deliveries, as_of), resources)


def rebuilt_orders(events: DataFrame, resources: DataFrame, reorders_df: DataFrame,
                   status_changes: DataFrame, usage_log: DataFrame,
                   classified: DataFrame | None = None) -> DataFrame:
    """The order book after the status moves, with the automatic orders the replay raised.

    Their quantities follow the usage up to the crossing, replayed requests included.
    """
    posted = events.where((F.col("kind") == USAGE) & F.col("reason").isNull())
    usage = usage_log.select("log_id", "res_id", "date_used", "quantity_used").unionByName(
        posted.select((F.lit(ledger.LOG_ID_BASE) + F.col("id")).alias("log_id"), "res_id",
                      F.col("ts").alias("date_used"),
                      from_cents("qty", "decimal(10,2)").alias("quantity_used")))
    crossings = posted.where("auto_order").select(
        "res_id", F.col("id").alias("request_id"), F.col("ts").alias("change_ts"),
        from_cents(F.col("balance") + F.col("qty")).alias("old_stock"),
        from_cents("balance").alias("new_stock"), from_cents("thr").alias("threshold"))
    raised = postings.automatic_orders(crossings, usage, resources)
    return reorders.order_book_after(status_changes, reorders_df, classified).unionByName(
        raised.select(*reorders_df.columns))


def stock_totals(ev: DataFrame, resources: DataFrame) -> DataFrame:
    """Each resource's stock before and after its replayed events, and what moved it."""
    is_use = F.col("kind") == USAGE
    acc = is_use & F.col("reason").isNull()
    per = ev.groupBy("res_id").agg(
        F.count_if(acc).alias("accepted_usage"),
        F.count_if(is_use & F.col("reason").isNotNull()).alias("rejected_usage"),
        F.sum(F.when(acc, F.col("qty"))).alias("_used"),
        F.sum(F.when(F.col("kind") == CREDIT, F.col("qty"))).alias("_recv"),
        F.count_if("auto_order").alias("auto_orders"),
        F.min("balance").alias("_low"),
        F.max_by("balance", F.struct("ts", "kind", "id", "line")).alias("_close"),
        F.max("ts").alias("last_event"))
    df = resources.select("res_id", "stock_level", "threshold").join(per, "res_id", "left")
    return df.select(
        "res_id", F.col("stock_level").cast("decimal(20,2)").alias("opening_stock"),
        F.coalesce(from_cents("_close"), F.col("stock_level")).cast("decimal(20,2)")
        .alias("closing_stock"),
        F.coalesce(from_cents("_used"), F.lit(0)).cast("decimal(20,2)").alias("used"),
        F.coalesce(from_cents("_recv"), F.lit(0)).cast("decimal(20,2)").alias("received"),
        F.coalesce(F.col("accepted_usage"), F.lit(0)).alias("accepted_usage"),
        F.coalesce(F.col("rejected_usage"), F.lit(0)).alias("rejected_usage"),
        F.coalesce(F.col("auto_orders"), F.lit(0)).alias("auto_orders"),
        F.least(from_cents("_low"), F.col("stock_level")).cast("decimal(20,2)").alias("lowest_stock"),
        "last_event")
