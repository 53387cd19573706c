"""Stock movements: usage postings, bulk deliveries and the daily ledger.

Posting with an overdraft check is not a prefix sum: a rejected request
leaves the balance alone, so a later and smaller request can still pass.
Where the opening stock covers all demand so far, though, nothing can be
rejected and the balance is a prefix sum; ``post_usage`` computes that part
in hour blocks and folds only the rest.  The fold shuffles those requests by
``res_id``, sorts each partition by ``(res_id, requested_at, request_id)``
and walks the rows in order with ``mapInArrow``, keeping one balance in
whole cents across Arrow batches, so memory stays constant however many
requests one resource has.  Everything else here (unchecked and capped
posting, deliveries, the ledger) is expressed with aggregates, joins and
windows that stay in the JVM.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import WIDE, cents, from_cents
from ..functions.prefix import blocked_running_sum, time_block
from ..functions.timefn import parse_ts, ts_lit

ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
UNKNOWN_RESOURCE = "UNKNOWN_RESOURCE"
INVALID_QUANTITY = "INVALID_QUANTITY"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"
LENGTH_MISMATCH = "LENGTH_MISMATCH"

# Posted requests become usage rows under ids of their own: request ids are also log ids.
LOG_ID_BASE = 1 << 61


def _fold_checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered overdraft-checked fold; rows arrive grouped and sorted by res_id."""
    current = object()
    balance = 0
    for batch in batches:
        res = batch.column("res_id").to_pylist()
        qty = batch.column("qty_cents").to_pylist()
        opening = batch.column("open_cents").to_pylist()
        reasons, balances = [], []
        for i, r in enumerate(res):
            if r != current:
                current, balance = r, opening[i]
            q = qty[i]
            if balance is None:
                reasons.append(UNKNOWN_RESOURCE)
            elif q is None or q <= 0:
                reasons.append(INVALID_QUANTITY)
            elif q > balance:
                reasons.append(INSUFFICIENT_STOCK)
            else:
                balance -= q
                reasons.append(None)
            balances.append(balance)
        yield pa.RecordBatch.from_arrays(
            list(batch.columns) + [pa.array(reasons, pa.string()),
                                   pa.array(balances, pa.int64())],
            names=list(batch.schema.names) + ["reason", "balance_cents"])


def distinct_requests(usage_requests: DataFrame) -> DataFrame:
    return usage_requests.dropDuplicates(["request_id"])


def post_usage_detail(usage_requests: DataFrame, resources: DataFrame,
                      partitions: int | None = None) -> DataFrame:
    """Every distinct request with its outcome, reason and balance after it.

    Columns: the request's columns, outcome, reason, balance_after,
    below_threshold, threshold and balance_before (null for unknown
    resources).

    Each resource's requests are cut into hour blocks.  While the opening
    stock covers every valid request up to the end of a block, all of them
    are accepted, so their balances are a running sum computed inside
    ``(res_id, hour)`` partitions: a busy resource with ample stock never
    meets the fold.  From the first block that could overdraw, the remaining
    requests of that resource go through the ordered fold, starting from the
    exact balance left by the blocks before.
    """
    req = distinct_requests(usage_requests)
    res = resources.select("res_id", "stock_level", "threshold")
    q = F.col("quantity_used")
    valid_cents = F.when(q.isNotNull() & (q > 0), cents(q)).otherwise(F.lit(0).cast(WIDE))
    known = (req.join(res, "res_id", "inner")
             .withColumn("_blk", time_block("requested_at"))
             .withColumn("_vc", valid_cents)
             .withColumn("open_cents", cents("stock_level")))
    # Block totals and the demand of all earlier blocks: one row per active hour.
    blocks = known.groupBy("res_id", "_blk").agg(F.sum("_vc").alias("_bt"),
                                                 F.first("open_cents").alias("_open"))
    before = (Window.partitionBy("res_id").orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_prev", F.coalesce(F.sum("_bt").over(before),
                                                   F.lit(0).cast(WIDE)))
    blocks = blocks.withColumn("_covered", F.col("_open") >= F.col("_prev") + F.col("_bt"))
    # The first uncovered block of a resource and the demand before it.
    tail_start = (blocks.where(~F.col("_covered")).groupBy("res_id")
                  .agg(F.min(F.struct("_blk", "_prev")).alias("_t"))
                  .select("res_id", F.col("_t._blk").alias("_tail_blk"),
                          F.col("_t._prev").alias("_tail_prev")))
    marked = (known.join(blocks.select("res_id", "_blk", "_prev"), ["res_id", "_blk"], "inner")
              .join(tail_start, "res_id", "left"))
    in_tail = F.col("_tail_blk").isNotNull() & (F.col("_blk") >= F.col("_tail_blk"))
    cols = [*req.columns, "threshold", "stock_level"]

    fast = marked.where(~in_tail)
    in_blk = (Window.partitionBy("res_id", "_blk").orderBy("requested_at", "request_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fast = fast.select(
        *cols,
        F.when(valid_cents == 0, F.lit(INVALID_QUANTITY)).alias("reason"),
        from_cents(F.col("open_cents") - F.col("_prev") - F.sum("_vc").over(in_blk))
        .alias("balance_after"))

    spark = usage_requests.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fold_in = (marked.where(in_tail)
               .select(*cols, cents("quantity_used").cast("long").alias("qty_cents"),
                       (F.col("open_cents") - F.col("_tail_prev")).cast("long").alias("open_cents"))
               .repartition(n, "res_id")
               .sortWithinPartitions("res_id", "requested_at", "request_id"))
    out_schema = T.StructType(list(fold_in.schema.fields) + [
        T.StructField("reason", T.StringType()), T.StructField("balance_cents", T.LongType())])
    slow = (fold_in.mapInArrow(_fold_checked, out_schema)
            .select(*cols, "reason", from_cents("balance_cents").alias("balance_after")))

    unknown = (req.join(res.select("res_id"), "res_id", "left_anti")
               .select(*req.columns, F.lit(None).cast("decimal(10,2)").alias("threshold"),
                       F.lit(None).cast("decimal(10,2)").alias("stock_level"),
                       F.lit(UNKNOWN_RESOURCE).alias("reason"),
                       F.lit(None).cast("decimal(20,2)").alias("balance_after")))
    out = fast.unionByName(slow).unionByName(unknown)
    accepted = F.col("reason").isNull()
    return out.select(
        *req.columns,
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        "reason", "balance_after",
        (accepted & (F.col("balance_after") < F.col("threshold"))).alias("below_threshold"),
        "threshold",
        F.when(accepted, F.col("balance_after") + q)
        .otherwise(F.col("balance_after")).cast("decimal(20,2)").alias("balance_before"),
    )


def post_usage(usage_requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Outcome of each distinct request with the running balance after it."""
    slim = usage_requests.select("request_id", "res_id", "requested_at", "quantity_used")
    d = post_usage_detail(slim, resources)
    return d.select("request_id", "res_id", "outcome", "reason", "balance_after",
                    F.coalesce(F.col("below_threshold"), F.lit(False)).alias("below_threshold"))


class Posting(NamedTuple):
    outcomes: DataFrame
    usage_rows: DataFrame
    snapshot: DataFrame


def apply_postings(detail: DataFrame, resources: DataFrame) -> Posting:
    """Usage rows and the new snapshot from the accepted requests of a posting.

    The closing stock is the opening stock minus the accepted quantities; it
    is aggregated by ``res_id`` (map-side combined) rather than read off the
    last folded row, so it needs no ordering.  ``last_updated`` is unchanged.
    """
    acc = detail.where(F.col("outcome") == ACCEPTED)
    usage_rows = acc.select(
        (F.lit(LOG_ID_BASE) + F.col("request_id")).alias("log_id"), "res_id",
        F.col("requested_at").alias("date_used"), "quantity_used", "department",
        "operator_id", "equipment_used", "notes")
    debits = acc.groupBy("res_id").agg(F.sum("quantity_used").alias("_debit"))
    snap = resources.join(debits, "res_id", "left").withColumn(
        "stock_level", (F.col("stock_level") - F.coalesce(F.col("_debit"), F.lit(0)))
        .cast("decimal(10,2)")).drop("_debit")
    outcomes = detail.select("request_id", "res_id", "outcome", "reason", "balance_after",
                             F.coalesce(F.col("below_threshold"), F.lit(False))
                             .alias("below_threshold"))
    return Posting(outcomes, usage_rows, snap.select(*resources.columns))


def post_usage_unchecked(usage_requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Debit every request of a known resource, overdrafts included."""
    req = distinct_requests(usage_requests).where(F.col("quantity_used").isNotNull())
    debits = req.groupBy("res_id").agg(F.sum("quantity_used").alias("_d"),
                                       F.max("requested_at").alias("_last"))
    df = resources.join(debits, "res_id", "left")
    return df.select(
        "res_id",
        (F.col("stock_level") - F.coalesce(F.col("_d"), F.lit(0))).cast("decimal(20,2)")
        .alias("stock_level"),
        F.coalesce(F.col("_last"), F.col("last_updated")).alias("last_updated"),
    )


def post_usage_capped(usage_requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Fill each request up to the remaining stock, skipping empty fills.

    Capping composes: ``max(max(b - q1, 0) - q2, 0) = max(b - q1 - q2, 0)`` for
    non-negative quantities, so the balance after a request is
    ``max(open - cumsum, 0)`` and the fill is the drop from the previous
    balance.  That is a running sum, computed in hour blocks.
    """
    req = (distinct_requests(usage_requests)
           .where(F.col("quantity_used").isNotNull() & (F.col("quantity_used") > 0))
           .select("request_id", "res_id", "requested_at", "quantity_used"))
    res = resources.select("res_id", F.greatest(F.col("stock_level"), F.lit(0))
                           .cast("decimal(20,2)").alias("_open"))
    df = req.join(res, "res_id", "inner")
    df = blocked_running_sum(df, ["res_id"], time_block("requested_at"),
                             ["requested_at", "request_id"], F.col("quantity_used"), "_cum")
    after = F.greatest(F.col("_open") - F.col("_cum"), F.lit(0))
    before = F.greatest(F.col("_open") - F.col("_cum") + F.col("quantity_used"), F.lit(0))
    out = df.select("request_id", "res_id",
                    F.col("quantity_used").alias("quantity_requested"),
                    (before - after).cast("decimal(10,2)").alias("quantity_filled"),
                    after.cast("decimal(20,2)").alias("balance_after"))
    return out.where(F.col("quantity_filled") > 0)


def delivery_lines(deliveries: DataFrame, resources: DataFrame, checked: bool = True,
                   as_of=None) -> DataFrame:
    """One row per batch position: batch_id, pos, res_id, quantity, ok, delivered_at.

    With ``checked`` only batches whose lists have equal length (and a
    non-null id list) contribute lines; ``ok`` marks a known resource with a
    positive quantity.  Missing quantity positions read as null.
    """
    b = deliveries
    if checked:
        b = b.where(F.col("res_ids").isNotNull()
                    & (F.size("res_ids") == F.coalesce(F.size("quantities"), F.lit(-1))))
    b = b.where(F.col("res_ids").isNotNull())
    lines = b.select(
        "batch_id",
        F.coalesce(F.col("delivery_date"), ts_lit(parse_ts(as_of))).alias("delivered_at"),
        F.posexplode(F.arrays_zip(F.col("res_ids").alias("res_id"),
                                  F.coalesce(F.col("quantities"),
                                             F.array().cast("array<decimal(10,2)>"))
                                  .alias("quantity"))).alias("pos", "_l"))
    lines = lines.select("batch_id", "delivered_at", "pos",
                         F.col("_l.res_id").alias("res_id"),
                         F.col("_l.quantity").alias("quantity"))
    known = resources.select("res_id", F.lit(True).alias("_known"))
    lines = lines.join(known, "res_id", "left")
    ok = (F.col("_known").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") > 0))
    return lines.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_known")


def _credit_snapshot(lines: DataFrame, resources: DataFrame, stamp) -> DataFrame:
    credits = lines.where("ok").groupBy("res_id").agg(
        F.sum("quantity").alias("_c"), F.max("delivered_at").alias("_last"))
    df = resources.join(credits, "res_id", "left")
    return df.withColumn("stock_level", (F.col("stock_level") + F.coalesce(F.col("_c"), F.lit(0)))
                         .cast("decimal(20,2)")).withColumn(
        "last_updated",
        F.when(F.col("_c").isNotNull(), stamp if stamp is not None else F.col("_last"))
        .otherwise(F.col("last_updated"))).drop("_c", "_last")


class Delivery(NamedTuple):
    batches: DataFrame
    snapshot: DataFrame


def bulk_delivery_full(deliveries: DataFrame, resources: DataFrame, as_of=None) -> Delivery:
    """Checked bulk receipt: per-batch outcome and counts, and the new snapshot."""
    lines = delivery_lines(deliveries, resources, checked=True, as_of=as_of)
    counts = lines.groupBy("batch_id").agg(
        F.count_if(F.col("ok")).alias("success_count"),
        F.count_if(~F.col("ok")).alias("failure_count"))
    bad = (F.col("res_ids").isNull()
           | (F.size("res_ids") != F.coalesce(F.size("quantities"), F.lit(-1))))
    batches = deliveries.select("batch_id", bad.alias("_bad")).join(counts, "batch_id", "left")
    batches = batches.select(
        "batch_id",
        F.when(F.col("_bad"), F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("outcome"),
        F.when(F.col("_bad"), F.lit(LENGTH_MISMATCH)).alias("reason"),
        F.coalesce(F.col("success_count"), F.lit(0)).cast("bigint").alias("success_count"),
        F.coalesce(F.col("failure_count"), F.lit(0)).cast("bigint").alias("failure_count"))
    snap = _credit_snapshot(lines, resources, ts_lit(parse_ts(as_of)))
    return Delivery(batches, snap)


def bulk_delivery(deliveries: DataFrame, resources: DataFrame, as_of=None) -> DataFrame:
    return bulk_delivery_full(deliveries, resources, as_of).batches


def bulk_delivery_dated(deliveries: DataFrame, resources: DataFrame, as_of=None) -> DataFrame:
    """Unchecked bulk receipt stamped with each batch's delivery date."""
    lines = delivery_lines(deliveries, resources, checked=False, as_of=as_of)
    snap = _credit_snapshot(lines, resources, None)
    return snap.select("res_id", "stock_level", "last_updated")


def stock_ledger(resources: DataFrame, usage_requests: DataFrame, deliveries: DataFrame,
                 as_of=None) -> DataFrame:
    """Daily used, received and closing balance per resource; no overdraft check.

    Movements are aggregated to ``(res_id, day)`` first, so the window that
    carries the balance runs over one row per active day of a resource.
    """
    res = resources.select("res_id", "stock_level")
    debits = (distinct_requests(usage_requests)
              .where(F.col("quantity_used") > 0)
              .join(res.select("res_id"), "res_id", "left_semi")
              .groupBy("res_id", F.to_date("requested_at").alias("ledger_day"))
              .agg(F.sum("quantity_used").alias("used")))
    lines = delivery_lines(deliveries, resources, checked=True, as_of=as_of)
    credits = (lines.where("ok")
               .groupBy("res_id", F.to_date("delivered_at").alias("ledger_day"))
               .agg(F.sum("quantity").alias("received")))
    moves = debits.join(credits, ["res_id", "ledger_day"], "full_outer").select(
        "res_id", "ledger_day",
        F.coalesce(F.col("used"), F.lit(0)).cast("decimal(20,2)").alias("used"),
        F.coalesce(F.col("received"), F.lit(0)).cast("decimal(20,2)").alias("received"))
    moves = moves.join(res, "res_id", "inner")
    out = blocked_running_sum(moves, ["res_id"], F.year("ledger_day"), ["ledger_day"],
                              F.col("received") - F.col("used"), "_net")
    return out.select("res_id", "ledger_day", "used", "received",
                      (F.col("stock_level") + F.col("_net")).cast("decimal(22,2)")
                      .alias("closing_balance"))


# Equivalent SQL (DuckDB).

POST_USAGE_UNCHECKED_SQL = """
WITH q AS (SELECT DISTINCT ON (request_id) * FROM usage_requests WHERE quantity_used IS NOT NULL),
d AS (SELECT res_id, sum(quantity_used) AS debit, max(requested_at) AS last_at FROM q GROUP BY res_id)
SELECT r.res_id, CAST(r.stock_level - coalesce(d.debit, 0) AS DECIMAL(20,2)) AS stock_level,
       coalesce(d.last_at, r.last_updated) AS last_updated
FROM resources r LEFT JOIN d ON r.res_id = d.res_id
"""

BULK_DELIVERY_DATED_SQL = """
WITH l AS (SELECT d.batch_id, coalesce(d.delivery_date, TIMESTAMP '2026-01-01 00:00:00') AS delivered_at,
                  d.res_ids[i] AS res_id, d.quantities[i] AS quantity
           FROM deliveries d, range(1, coalesce(len(d.res_ids), 0) + 1) t(i)),
ok AS (SELECT l.* FROM l JOIN resources r ON l.res_id = r.res_id
       WHERE l.quantity IS NOT NULL AND l.quantity > 0),
c AS (SELECT res_id, sum(quantity) AS credit, max(delivered_at) AS last_at FROM ok GROUP BY res_id)
SELECT r.res_id, CAST(r.stock_level + coalesce(c.credit, 0) AS DECIMAL(20,2)) AS stock_level,
       CASE WHEN c.credit IS NOT NULL THEN c.last_at ELSE r.last_updated END AS last_updated
FROM resources r LEFT JOIN c ON r.res_id = c.res_id
"""

BULK_DELIVERY_SQL = """
WITH b AS (SELECT *, res_ids IS NULL OR len(res_ids) <> coalesce(len(quantities), -1) AS bad
           FROM deliveries),
l AS (SELECT b.batch_id, b.res_ids[i] AS res_id, b.quantities[i] AS quantity
      FROM b, range(1, coalesce(len(b.res_ids), 0) + 1) t(i) WHERE NOT b.bad),
j AS (SELECT l.batch_id,
             (r.res_id IS NOT NULL AND l.quantity IS NOT NULL AND l.quantity > 0) AS ok
      FROM l LEFT JOIN resources r ON l.res_id = r.res_id),
c AS (SELECT batch_id, count(*) FILTER (WHERE ok) AS s, count(*) FILTER (WHERE NOT ok) AS f
      FROM j GROUP BY batch_id)
SELECT b.batch_id, CASE WHEN b.bad THEN 'REJECTED' ELSE 'ACCEPTED' END AS outcome,
       CASE WHEN b.bad THEN 'LENGTH_MISMATCH' END AS reason,
       CAST(coalesce(c.s, 0) AS BIGINT) AS success_count,
       CAST(coalesce(c.f, 0) AS BIGINT) AS failure_count
FROM b LEFT JOIN c ON b.batch_id = c.batch_id
"""

POST_USAGE_CAPPED_SQL = """
WITH q AS (SELECT DISTINCT ON (request_id) * FROM usage_requests WHERE quantity_used > 0),
j AS (SELECT q.request_id, q.res_id, q.requested_at, q.quantity_used,
             greatest(r.stock_level, 0) AS opening
      FROM q JOIN resources r ON q.res_id = r.res_id),
c AS (SELECT *, sum(quantity_used) OVER (PARTITION BY res_id ORDER BY requested_at, request_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM j),
f AS (SELECT request_id, res_id, quantity_used,
             greatest(opening - cum + quantity_used, 0) - greatest(opening - cum, 0) AS filled,
             greatest(opening - cum, 0) AS after FROM c)
SELECT request_id, res_id, quantity_used AS quantity_requested,
       CAST(filled AS DECIMAL(10,2)) AS quantity_filled, CAST(after AS DECIMAL(20,2)) AS balance_after
FROM f WHERE filled > 0
"""

STOCK_LEDGER_SQL = """
WITH q AS (SELECT DISTINCT ON (request_id) * FROM usage_requests),
d AS (SELECT q.res_id, CAST(q.requested_at AS DATE) AS ledger_day, sum(q.quantity_used) AS used
      FROM q JOIN resources r ON q.res_id = r.res_id WHERE q.quantity_used > 0 GROUP BY 1, 2),
l AS (SELECT b.res_ids[i] AS res_id, b.quantities[i] AS quantity,
             CAST(coalesce(b.delivery_date, TIMESTAMP '2026-01-01 00:00:00') AS DATE) AS ledger_day
      FROM deliveries b, range(1, coalesce(len(b.res_ids), 0) + 1) t(i)
      WHERE b.res_ids IS NOT NULL AND len(b.res_ids) = coalesce(len(b.quantities), -1)),
c AS (SELECT l.res_id, l.ledger_day, sum(l.quantity) AS received
      FROM l JOIN resources r ON l.res_id = r.res_id WHERE l.quantity > 0 GROUP BY 1, 2),
m AS (SELECT coalesce(d.res_id, c.res_id) AS res_id, coalesce(d.ledger_day, c.ledger_day) AS ledger_day,
             coalesce(d.used, 0) AS used, coalesce(c.received, 0) AS received
      FROM d FULL OUTER JOIN c ON d.res_id = c.res_id AND d.ledger_day = c.ledger_day)
SELECT m.res_id, m.ledger_day, CAST(m.used AS DECIMAL(20,2)) AS used,
       CAST(m.received AS DECIMAL(20,2)) AS received,
       CAST(r.stock_level + sum(m.received - m.used) OVER (PARTITION BY m.res_id ORDER BY m.ledger_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS closing_balance
FROM m JOIN resources r ON m.res_id = r.res_id
"""
