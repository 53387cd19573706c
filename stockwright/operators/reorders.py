"""The reorder lifecycle: requests, sweeps, status moves, credits and crossings.

Guards that would naively be checked one request at a time are set-based
rules:

* "an earlier request already created an order" is the first passing
  request per resource, found by a ``min(struct(time, id))`` aggregate that
  combines map-side, so a hot resource is not funnelled into one task;
* the status machine accepts every valid move up to and including the first
  valid move into a terminal status, so acceptance is decided by comparing
  each change with its order's first terminal move (again an aggregate),
  not by replaying the orders one change at a time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import cents
from ..functions.numeric import reorder_qty as _reorder_qty
from ..functions.prefix import blocked_last_before, time_block
from ..functions.timefn import parse_ts, ts_lit
from .usage_stats import RATE_DAYS, distinct_usage, usage_window_stats

ACTIVE = ("Pending", "Approved", "Ordered")
TERMINAL = ("Delivered", "Cancelled")
STATUSES = ACTIVE + TERMINAL
LEAD_DAYS = 7

CREATED = "CREATED"
REJECTED = "REJECTED"
ACCEPTED = "ACCEPTED"
UNKNOWN_RESOURCE = "UNKNOWN_RESOURCE"
NOT_BELOW_THRESHOLD = "NOT_BELOW_THRESHOLD"
ACTIVE_REORDER_EXISTS = "ACTIVE_REORDER_EXISTS"
UNKNOWN_ORDER = "UNKNOWN_ORDER"
TERMINAL_STATUS = "TERMINAL_STATUS"
INVALID_STATUS = "INVALID_STATUS"
QUANTITY_TOO_LARGE = "QUANTITY_TOO_LARGE"


def active_order_resources(reorders: DataFrame) -> DataFrame:
    """Distinct res_ids holding an order whose status is exactly an active one."""
    return (reorders.where(F.col("status").isin(*ACTIVE))
            .select("res_id").distinct())


def order_quantity(q: Column, threshold: Column, fallback: bool = True) -> Column:
    """The sized quantity, or twice the threshold when sizing gives nothing.

    Null if it is too large for an order, so that one such order stops no others.
    """
    if not fallback:
        return q.try_cast("decimal(10,2)")
    return F.when(q > 0, q.try_cast("decimal(10,2)")).otherwise(
        (threshold * 2).try_cast("decimal(10,2)"))


def _sized(resources: DataFrame, usage_log: DataFrame, as_of) -> DataFrame:
    stats = usage_window_stats(usage_log, as_of, RATE_DAYS, trend_days=None)
    return resources.join(stats, "res_id", "left").withColumn(
        "_q", _reorder_qty(cents(F.col("total")), F.col("n"), F.col("threshold")))


def _lead(col: Column, days: int = LEAD_DAYS) -> Column:
    return col + F.make_dt_interval(F.lit(days))


def request_reorders(reorder_requests: DataFrame, resources: DataFrame,
                     reorders: DataFrame, usage_log: DataFrame, as_of=None) -> DataFrame:
    req = reorder_requests.dropDuplicates(["request_id"])
    res = _sized(resources.select("res_id", "stock_level", "threshold", "supplier_id"),
                 usage_log, as_of).withColumn("_known", F.lit(True))
    active = active_order_resources(reorders).withColumn("_active", F.lit(True))
    df = (req.join(res, "res_id", "left").join(active, "res_id", "left"))
    unknown = F.col("_known").isNull()
    well = F.col("stock_level") >= F.col("threshold")
    has_active = F.col("_active").isNotNull()
    passing = ~unknown & ~well & ~has_active
    key = F.struct("requested_at", "request_id")
    first = (df.where(passing).groupBy("res_id")
             .agg(F.min(key).alias("_first")))
    df = df.join(first, "res_id", "left")
    created = passing & (key == F.col("_first"))
    reason = (F.when(unknown, F.lit(UNKNOWN_RESOURCE))
              .when(well, F.lit(NOT_BELOW_THRESHOLD))
              .when(~created, F.lit(ACTIVE_REORDER_EXISTS)))
    return df.select(
        "request_id", "res_id",
        F.when(created, F.lit(CREATED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        reason.alias("reason"),
        F.when(created, order_quantity(F.col("_q"), F.col("threshold"))).alias("quantity"),
        F.when(created, F.col("requested_at")).alias("order_date"),
        F.when(created, _lead(F.col("requested_at"))).alias("expected_delivery"),
        F.when(created, F.col("approved_by")).alias("approved_by"),
        F.when(created, F.col("supplier_id")).alias("supplier_id"),
    )


def request_reorders_unchecked(reorder_requests: DataFrame, resources: DataFrame,
                               usage_log: DataFrame, as_of=None) -> DataFrame:
    req = reorder_requests.dropDuplicates(["request_id"])
    res = _sized(resources.select("res_id", "threshold"), usage_log, as_of)
    df = req.join(res, "res_id", "inner")
    return df.select(
        "request_id", "res_id",
        F.col("_q").try_cast("decimal(10,2)").alias("quantity"),
        F.lit("Pending").alias("status"),
        F.col("requested_at").alias("order_date"),
        "approved_by",
        F.lit(None).cast("timestamp_ntz").alias("expected_delivery"),
    )


SYSTEM_AUTO = "SYSTEM_AUTO"


def sweep_reorders(resources: DataFrame, suppliers: DataFrame, reorders: DataFrame,
                   usage_log: DataFrame, as_of=None) -> DataFrame:
    """One sized Pending order per low resource with a known supplier and no active order."""
    as_of = parse_ts(as_of)
    low = resources.where(F.col("stock_level") < F.col("threshold")).select(
        "res_id", "stock_level", "threshold", "supplier_id")
    sup = suppliers.select("supplier_id", F.col("name").alias("supplier_name"), "contact")
    cand = (low.join(sup, "supplier_id", "inner")
            .join(active_order_resources(reorders), "res_id", "left_anti"))
    sized = _sized(cand, usage_log, as_of)
    return sized.select(
        "res_id", "supplier_id", "supplier_name", "contact",
        order_quantity(F.col("_q"), F.col("threshold")).alias("quantity"),
        ts_lit(as_of).alias("order_date"),
        ts_lit(as_of + timedelta(days=LEAD_DAYS)).alias("expected_delivery"),
        F.lit("Pending").alias("status"),
        F.lit(SYSTEM_AUTO).alias("approved_by"),
        F.when(F.col("threshold") != 0,
               F.col("stock_level").cast("double") / F.col("threshold").cast("double"))
        .alias("stock_ratio"),
    ).orderBy(F.col("stock_ratio").asc_nulls_last(), "res_id")


def classify_status_changes(status_changes: DataFrame, reorders: DataFrame) -> DataFrame:
    """Each distinct change with its outcome and reason under the status machine.

    Adds ``_key`` (changed_at, change_id), the order's stored ``status_init``,
    ``approved_by_init``, ``approval_date_init``, ``actual_delivery_init``,
    ``res_id``, ``quantity``, ``outcome`` and ``reason``.
    """
    ch = status_changes.dropDuplicates(["change_id"]).withColumn(
        "_key", F.struct("changed_at", "change_id"))
    orders = reorders.select(
        "order_id", "res_id", "quantity", F.col("status").alias("status_init"),
        F.col("approved_by").alias("approved_by_init"),
        F.col("approval_date").alias("approval_date_init"),
        F.col("actual_delivery").alias("actual_delivery_init"),
        F.lit(True).alias("_known"))
    df = ch.join(orders, "order_id", "left")
    known = F.col("_known").isNotNull()
    valid = F.col("new_status").isin(*STATUSES)
    init_terminal = F.coalesce(F.col("status_init").isin(*TERMINAL), F.lit(False))
    first_term = (df.where(known & ~init_terminal & valid & F.col("new_status").isin(*TERMINAL))
                  .groupBy("order_id").agg(F.min("_key").alias("_term")))
    df = df.join(first_term, "order_id", "left")
    after_term = F.col("_term").isNotNull() & (F.col("_key") > F.col("_term"))
    reason = (F.when(~known, F.lit(UNKNOWN_ORDER))
              .when(init_terminal | after_term, F.lit(TERMINAL_STATUS))
              .when(~valid, F.lit(INVALID_STATUS)))
    return (df.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit(ACCEPTED))
                        .otherwise(F.lit(REJECTED)))
            .drop("_known", "_term"))


def apply_status_changes(status_changes: DataFrame, reorders: DataFrame,
                         classified: DataFrame | None = None) -> DataFrame:
    """The order book after all status moves, one row per stored order."""
    c = classified if classified is not None else classify_status_changes(status_changes, reorders)
    acc = F.col("outcome") == ACCEPTED
    approved = acc & (F.col("new_status") == "Approved")
    delivered = acc & (F.col("new_status") == "Delivered")
    per = c.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by(F.when(acc, F.col("new_status")), F.when(acc, F.col("_key"))).alias("_last"),
        F.min(F.when(approved, F.col("changed_at"))).alias("_appr_at"),
        F.min_by(F.col("updated_by"),
                 F.when(approved & F.col("updated_by").isNotNull(), F.col("_key")))
        .alias("_appr_by"),
        F.min(F.when(delivered, F.col("changed_at"))).alias("_deliv_at"),
        F.count_if(~acc).alias("_rej"),
    )
    df = reorders.join(per, "order_id", "left")
    return df.select(
        "order_id",
        F.coalesce(F.col("_last"), F.col("status")).alias("status"),
        F.coalesce(F.col("approved_by"), F.col("_appr_by")).alias("approved_by"),
        F.coalesce(F.col("approval_date"), F.col("_appr_at")).alias("approval_date"),
        F.coalesce(F.col("actual_delivery"), F.col("_deliv_at")).alias("actual_delivery"),
        F.coalesce(F.col("_rej"), F.lit(0)).cast("bigint").alias("rejected_changes"),
    )


def order_book_after(status_changes: DataFrame, reorders: DataFrame,
                     classified: DataFrame | None = None) -> DataFrame:
    """Full reorders rows with statuses and stamps after the moves."""
    new = apply_status_changes(status_changes, reorders, classified)
    keep = [c for c in reorders.columns
            if c not in ("status", "approved_by", "approval_date", "actual_delivery")]
    return reorders.select(*keep).join(new.drop("rejected_changes"), "order_id", "inner") \
        .select(*reorders.columns)


def status_change_outcomes(classified: DataFrame) -> DataFrame:
    """Per change: order_id, outcome, reason, status_before and status_after.

    ``status_before`` is the status left by the latest accepted earlier
    change of the same order, or the stored status.
    """
    acc = F.col("outcome") == ACCEPTED
    # The look-back runs in (order, hour) blocks, so an order with very many
    # changes is not one window partition.
    df = blocked_last_before(classified, ["order_id"], time_block("changed_at"),
                             ["changed_at", "change_id"], F.when(acc, F.col("new_status")),
                             "_prev")
    known = F.col("status_init").isNotNull()
    df = df.withColumn("status_before", F.when(known, F.coalesce(F.col("_prev"),
                                                                 F.col("status_init"))))
    return df.select(
        "change_id", "order_id", "outcome", "reason", "status_before",
        F.when(acc, F.col("new_status")).otherwise(F.col("status_before")).alias("status_after"))


def credit_deliveries(status_changes: DataFrame, reorders: DataFrame, resources: DataFrame,
                      classified: DataFrame | None = None) -> DataFrame:
    """Stock plus the quantity of every order accepted into Delivered (once each)."""
    c = classified if classified is not None else classify_status_changes(status_changes, reorders)
    credits = (c.where((F.col("outcome") == ACCEPTED) & (F.col("new_status") == "Delivered"))
               .groupBy("res_id").agg(F.sum("quantity").alias("_c"),
                                      F.max("changed_at").alias("_last")))
    df = resources.join(credits, "res_id", "left")
    return df.select(
        "res_id",
        (F.col("stock_level") + F.coalesce(F.col("_c"), F.lit(0))).cast("decimal(20,2)")
        .alias("stock_level"),
        F.coalesce(F.col("_last"), F.col("last_updated")).alias("last_updated"))


def overwrite_status(status_changes: DataFrame, reorders: DataFrame) -> DataFrame:
    """Last write wins: the latest requested status, exactly as written."""
    ch = status_changes.dropDuplicates(["change_id"])
    last = ch.groupBy("order_id").agg(
        F.max_by("new_status", F.struct("changed_at", "change_id")).alias("_new"))
    df = reorders.select("order_id", F.col("status").alias("status_before")).join(
        last, "order_id", "left")
    return df.select("order_id", "status_before",
                     F.coalesce(F.col("_new"), F.col("status_before")).alias("status"))


def threshold_crossings(row_changes: DataFrame) -> DataFrame:
    """Resource updates falling from at or above the threshold to below it."""
    ch = row_changes.where((F.col("table_name") == "RESOURCES")
                           & (F.col("operation_type") == "UPDATE"))
    ch = ch.dropDuplicates(["change_id"])
    b, a = F.col("before"), F.col("after")
    cross = (b.stock_level >= b.threshold) & (a.stock_level < a.threshold)
    return ch.where(F.coalesce(cross, F.lit(False))).select(
        "change_id", F.col("record_id").alias("res_id"), "change_ts",
        b.stock_level.alias("old_stock"), a.stock_level.alias("new_stock"),
        a.threshold.alias("threshold"))


def first_crossings(crossings: DataFrame, reorders: DataFrame) -> DataFrame:
    """First crossing by (change_ts, change_id) per resource with no active order."""
    eligible = crossings.join(active_order_resources(reorders), "res_id", "left_anti")
    return (eligible.groupBy("res_id")
            .agg(F.min(F.struct("change_ts", "change_id", "old_stock", "new_stock",
                                "threshold")).alias("_c"))
            .select("res_id", "_c.*"))


def rate_at(events: DataFrame, usage_log: DataFrame, ts_col: str,
            days: float = RATE_DAYS, last_id: str | None = None) -> DataFrame:
    """Usage count and total in ``[ts - days, ts]`` for each (res_id, ts) event.

    ``events`` holds at most one row per res_id, so joining usage on res_id
    never multiplies usage rows.  The events' earliest and latest times (one
    small aggregate) bound the usage scan with literals that reach the
    Parquet reader, so only the history the windows can touch is read; the
    per-event window filter runs before the copies are removed.  Of the usage at the event's
    own time, only rows up to the ``log_id`` in column ``last_id`` count, if that is given.
    """
    last = F.col(last_id) if last_id else F.lit(None).cast("long")
    ev = events.select("res_id", F.col(ts_col).alias("_t"), last.alias("_last"))
    lo, hi = ev.agg(F.min("_t"), F.max("_t")).first()
    u = usage_log.select("log_id", "res_id", "date_used", "quantity_used")
    if lo is None:
        u = u.where(F.lit(False))
    else:
        u = u.where((F.col("date_used") >= ts_lit(lo - timedelta(days=days)))
                    & (F.col("date_used") <= ts_lit(hi)))
    j = u.join(ev, "res_id", "inner").where(
        ((F.col("date_used") < F.col("_t")) | (F.col("date_used") == F.col("_t"))
         & (F.col("_last").isNull() | (F.col("log_id") <= F.col("_last"))))
        & (F.col("date_used") >= F.col("_t") - F.make_dt_interval(F.lit(int(days)))))
    j = distinct_usage(j)
    return j.groupBy("res_id").agg(F.count(F.lit(1)).alias("n"),
                                   F.sum("quantity_used").alias("total"))


def auto_reorder(row_changes: DataFrame, reorders: DataFrame, resources: DataFrame,
                 usage_log: DataFrame) -> DataFrame:
    """A Pending order at each resource's first crossing when none is active."""
    first = first_crossings(threshold_crossings(row_changes), reorders)
    return auto_reorder_from(first, reorders, resources, usage_log)


MOST_QUANTITY = "99999999.99"


def failed_reorders(row_changes: DataFrame, reorder_requests: DataFrame, resources: DataFrame, suppliers: DataFrame,
                    reorders: DataFrame, usage_log: DataFrame, as_of=None) -> DataFrame:
    """Orders too large for the order book, with their quantity in full.

    One row per order that threshold crossings (AUTO), the low-stock sweep (SWEEP) or unchecked
    requests (REQUEST) would create, with the id of what caused it.
    """
    q, threshold = F.col("_q"), F.col("threshold")
    or_floor = F.when(q > 0, q).otherwise(threshold * 2)
    first = first_crossings(threshold_crossings(row_changes), reorders)
    crossed = first.join(rate_at(first, usage_log, "change_ts"), "res_id", "left").withColumn(
        "_q", _reorder_qty(cents(F.col("total")), F.col("n"), threshold))
    sized = _sized(resources.select("res_id", "stock_level", "threshold", "supplier_id"), usage_log, as_of)
    swept = (sized.where(F.col("stock_level") < threshold).join(suppliers.select("supplier_id"), "supplier_id", "left_semi")
             .join(active_order_resources(reorders), "res_id", "left_anti"))
    asked = reorder_requests.dropDuplicates(["request_id"]).select("request_id", "res_id").join(sized, "res_id")
    found = None
    for source, rows, source_id, quantity in (("AUTO", crossed, "change_id", or_floor), ("SWEEP", swept, "res_id", or_floor),
                                              ("REQUEST", asked, "request_id", q)):
        part = rows.where(quantity > F.lit(MOST_QUANTITY).cast("decimal(10,2)")).select(
            F.lit(source).alias("source"), F.col(source_id).alias("source_id"), F.col("res_id"),
            quantity.cast("decimal(20,2)").alias("quantity"), F.lit(QUANTITY_TOO_LARGE).alias("reason"))
        found = part if found is None else found.unionByName(part)
    return found


def auto_reorder_from(first: DataFrame, reorders: DataFrame, resources: DataFrame,
                      usage_log: DataFrame) -> DataFrame:
    """Sized Pending orders for given first crossings (one row per res_id)."""
    stats = rate_at(first, usage_log, "change_ts")
    sup = resources.select("res_id", "supplier_id")
    df = first.join(stats, "res_id", "left").join(sup, "res_id", "left")
    q = _reorder_qty(cents(F.col("total")), F.col("n"), F.col("threshold"))
    return df.select(
        "res_id", "change_id",
        order_quantity(q, F.col("threshold")).alias("quantity"),
        F.col("change_ts").alias("order_date"),
        _lead(F.col("change_ts")).alias("expected_delivery"),
        F.lit("Pending").alias("status"),
        F.lit(None).cast("string").alias("approved_by"),
        "supplier_id",
        # carried for the audit rows of automatic reorders
        "change_ts", "old_stock", "new_stock", "threshold",
    )


AUTO_REORDER_COLUMNS = ["res_id", "change_id", "quantity", "order_date", "expected_delivery",
                        "status", "approved_by", "supplier_id"]


# Equivalent SQL (DuckDB).

OVERWRITE_STATUS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM status_changes),
l AS (SELECT order_id, arg_max(new_status, (changed_at, change_id)) AS new_status
      FROM c GROUP BY order_id)
SELECT o.order_id, o.status AS status_before, coalesce(l.new_status, o.status) AS status
FROM reorders o LEFT JOIN l ON o.order_id = l.order_id
"""

THRESHOLD_CROSSINGS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM row_changes
           WHERE table_name = 'RESOURCES' AND operation_type = 'UPDATE')
SELECT change_id, record_id AS res_id, change_ts, before.stock_level AS old_stock,
       after.stock_level AS new_stock, after.threshold AS threshold
FROM c WHERE before.stock_level >= before.threshold AND after.stock_level < after.threshold
"""

SWEEP_REORDERS_SQL = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, quantity_used FROM usage_log
           WHERE date_used >= TIMESTAMP '2025-12-02 00:00:00'),
s AS (SELECT res_id, count(*) AS n, sum(quantity_used) AS total FROM u GROUP BY res_id),
c AS (SELECT r.*, p.name AS supplier_name, p.contact FROM resources r
      JOIN suppliers p ON r.supplier_id = p.supplier_id
      WHERE r.stock_level < r.threshold
        AND r.res_id NOT IN (SELECT res_id FROM reorders
                             WHERE status IN ('Pending', 'Approved', 'Ordered'))),
x AS (SELECT c.*,
             CASE WHEN coalesce(s.n, 0) > 0
                  THEN greatest(37 * CAST(s.total * 100 AS HUGEINT),
                                2 * CAST(c.threshold * 100 AS HUGEINT) * s.n)
                  ELSE greatest(CAST(0 AS HUGEINT), 2 * CAST(c.threshold * 100 AS HUGEINT)) END AS num,
             CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(100 AS HUGEINT) * s.n
                  ELSE CAST(100 AS HUGEINT) END AS den
      FROM c LEFT JOIN s ON c.res_id = s.res_id),
q AS (SELECT *, sign(num) * ((2 * abs(num) + den) // (2 * den)) AS qty FROM x)
SELECT res_id, supplier_id, supplier_name, contact,
       CAST(CASE WHEN qty > 0 THEN qty ELSE 2 * threshold END AS DECIMAL(10,2)) AS quantity,
       TIMESTAMP '2026-01-01 00:00:00' AS order_date,
       TIMESTAMP '2026-01-08 00:00:00' AS expected_delivery,
       'Pending' AS status, 'SYSTEM_AUTO' AS approved_by,
       CASE WHEN threshold <> 0 THEN CAST(stock_level AS DOUBLE) / CAST(threshold AS DOUBLE) END
         AS stock_ratio
FROM q ORDER BY stock_ratio NULLS LAST, res_id
"""

# Each distinct change with its position in its order and the machine's reason.
_STATUS_MACHINE = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM status_changes),
j AS (SELECT c.*, o.status AS init, o.res_id, o.quantity, o.order_id IS NOT NULL AS known,
             row_number() OVER (PARTITION BY c.order_id ORDER BY c.changed_at, c.change_id) AS rk
      FROM c LEFT JOIN reorders o ON c.order_id = o.order_id),
t AS (SELECT order_id, min(rk) AS term FROM j
      WHERE known AND init NOT IN ('Delivered', 'Cancelled')
        AND new_status IN ('Delivered', 'Cancelled') GROUP BY order_id),
k AS (SELECT j.*,
             CASE WHEN NOT j.known THEN 'UNKNOWN_ORDER'
                  WHEN j.init IN ('Delivered', 'Cancelled') OR j.rk > t.term THEN 'TERMINAL_STATUS'
                  WHEN j.new_status NOT IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
                    THEN 'INVALID_STATUS' END AS reason
      FROM j LEFT JOIN t ON j.order_id = t.order_id)
"""

APPLY_STATUS_CHANGES_SQL = _STATUS_MACHINE + """,
a AS (SELECT order_id,
             arg_max(new_status, rk) FILTER (WHERE reason IS NULL) AS last_status,
             min(changed_at) FILTER (WHERE reason IS NULL AND new_status = 'Approved') AS appr_at,
             arg_min(updated_by, rk) FILTER (WHERE reason IS NULL AND new_status = 'Approved'
                                             AND updated_by IS NOT NULL) AS appr_by,
             min(changed_at) FILTER (WHERE reason IS NULL AND new_status = 'Delivered') AS deliv_at,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rej
      FROM k GROUP BY order_id)
SELECT o.order_id, coalesce(a.last_status, o.status) AS status,
       coalesce(o.approved_by, a.appr_by) AS approved_by,
       coalesce(o.approval_date, a.appr_at) AS approval_date,
       coalesce(o.actual_delivery, a.deliv_at) AS actual_delivery,
       CAST(coalesce(a.rej, 0) AS BIGINT) AS rejected_changes
FROM reorders o LEFT JOIN a ON o.order_id = a.order_id
"""

ORDER_STATUS_OUTCOMES_SQL = _STATUS_MACHINE + """,
p AS (SELECT k.*, last_value(CASE WHEN reason IS NULL THEN new_status END IGNORE NULLS)
                    OVER (PARTITION BY order_id ORDER BY rk
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM k)
SELECT change_id, order_id, CASE WHEN reason IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS outcome,
       reason, CASE WHEN known THEN coalesce(prev, init) END AS status_before,
       CASE WHEN reason IS NULL THEN new_status WHEN known THEN coalesce(prev, init) END AS status_after
FROM p
"""

CREDIT_DELIVERIES_SQL = _STATUS_MACHINE + """,
cr AS (SELECT res_id, sum(quantity) AS credit, max(changed_at) AS last_at FROM k
       WHERE reason IS NULL AND new_status = 'Delivered' GROUP BY res_id)
SELECT r.res_id, CAST(r.stock_level + coalesce(cr.credit, 0) AS DECIMAL(20,2)) AS stock_level,
       coalesce(cr.last_at, r.last_updated) AS last_updated
FROM resources r LEFT JOIN cr ON r.res_id = cr.res_id
"""

REQUEST_REORDERS_SQL = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, quantity_used FROM usage_log
           WHERE date_used >= TIMESTAMP '2025-12-02 00:00:00'),
s AS (SELECT res_id, count(*) AS n, sum(quantity_used) AS total FROM u GROUP BY res_id),
q AS (SELECT DISTINCT ON (request_id) * FROM reorder_requests),
act AS (SELECT DISTINCT res_id FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered')),
j AS (SELECT q.*, r.res_id IS NOT NULL AS known, r.stock_level, r.threshold, r.supplier_id,
             a.res_id IS NOT NULL AS has_active,
             CASE WHEN coalesce(s.n, 0) > 0
                  THEN greatest(37 * CAST(s.total * 100 AS HUGEINT),
                                2 * CAST(r.threshold * 100 AS HUGEINT) * s.n)
                  ELSE greatest(CAST(0 AS HUGEINT), 2 * CAST(r.threshold * 100 AS HUGEINT)) END AS num,
             CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(100 AS HUGEINT) * s.n
                  ELSE CAST(100 AS HUGEINT) END AS den
      FROM q LEFT JOIN resources r ON q.res_id = r.res_id LEFT JOIN act a ON q.res_id = a.res_id
      LEFT JOIN s ON q.res_id = s.res_id),
p AS (SELECT *, coalesce(known AND stock_level < threshold AND NOT has_active, false) AS passing FROM j),
f AS (SELECT *, row_number() OVER (PARTITION BY res_id, passing ORDER BY requested_at, request_id) AS pr
      FROM p),
g AS (SELECT *, passing AND pr = 1 AS created,
             sign(num) * ((2 * abs(num) + den) // (2 * den)) AS qty FROM f)
SELECT request_id, res_id, CASE WHEN created THEN 'CREATED' ELSE 'REJECTED' END AS outcome,
       CASE WHEN NOT known THEN 'UNKNOWN_RESOURCE'
            WHEN stock_level >= threshold THEN 'NOT_BELOW_THRESHOLD'
            WHEN NOT created THEN 'ACTIVE_REORDER_EXISTS' END AS reason,
       CASE WHEN created THEN CAST(CASE WHEN qty > 0 THEN qty ELSE 2 * threshold END AS DECIMAL(10,2))
       END AS quantity,
       CASE WHEN created THEN requested_at END AS order_date,
       CASE WHEN created THEN requested_at + INTERVAL 7 DAY END AS expected_delivery,
       CASE WHEN created THEN approved_by END AS approved_by,
       CASE WHEN created THEN supplier_id END AS supplier_id
FROM g
"""

AUTO_REORDER_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM row_changes
           WHERE table_name = 'RESOURCES' AND operation_type = 'UPDATE'),
x AS (SELECT change_id, record_id AS res_id, change_ts, after.threshold AS threshold FROM c
      WHERE before.stock_level >= before.threshold AND after.stock_level < after.threshold
        AND NOT EXISTS (SELECT 1 FROM reorders o WHERE o.res_id = c.record_id
                        AND o.status IN ('Pending', 'Approved', 'Ordered'))),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY change_ts, change_id)
                     AS rn FROM x) WHERE rn = 1),
u AS (SELECT DISTINCT ON (log_id) log_id, res_id, date_used, quantity_used FROM usage_log),
s AS (SELECT f.res_id, count(*) AS n, sum(u.quantity_used) AS total FROM f JOIN u
      ON u.res_id = f.res_id AND u.date_used <= f.change_ts AND u.date_used >= f.change_ts - INTERVAL 30 DAY
      GROUP BY f.res_id),
y AS (SELECT f.*,
             CASE WHEN coalesce(s.n, 0) > 0
                  THEN greatest(37 * CAST(s.total * 100 AS HUGEINT),
                                2 * CAST(f.threshold * 100 AS HUGEINT) * s.n)
                  ELSE greatest(CAST(0 AS HUGEINT), 2 * CAST(f.threshold * 100 AS HUGEINT)) END AS num,
             CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(100 AS HUGEINT) * s.n
                  ELSE CAST(100 AS HUGEINT) END AS den
      FROM f LEFT JOIN s ON f.res_id = s.res_id),
z AS (SELECT *, sign(num) * ((2 * abs(num) + den) // (2 * den)) AS qty FROM y)
SELECT z.res_id, z.change_id,
       CAST(CASE WHEN qty > 0 THEN qty ELSE 2 * z.threshold END AS DECIMAL(10,2)) AS quantity,
       z.change_ts AS order_date, z.change_ts + INTERVAL 7 DAY AS expected_delivery,
       'Pending' AS status, CAST(NULL AS VARCHAR) AS approved_by, r.supplier_id
FROM z LEFT JOIN resources r ON z.res_id = r.res_id
"""


def overdue_orders(reorders_df: DataFrame, resources: DataFrame, suppliers: DataFrame,
                   as_of=None) -> DataFrame:
    """Active orders whose expected delivery has passed, longest overdue first.

    The supplier is the order's own, else its resource's.  days_overdue is
    whole days from expected_delivery to as_of, truncated.
    """
    at = ts_lit(parse_ts(as_of))
    o = reorders_df.where(F.col("status").isin(*ACTIVE) & (F.col("expected_delivery") < at))
    res = resources.select("res_id", F.col("name").alias("resource_name"),
                           F.col("supplier_id").alias("_rs"))
    df = o.join(res, "res_id", "left").withColumn(
        "_sup", F.coalesce(F.col("supplier_id"), F.col("_rs")))
    sup = suppliers.select(F.col("supplier_id").alias("_sup"), F.col("name").alias("supplier_name"))
    df = df.join(sup, "_sup", "left")
    days = F.timestamp_diff("DAY", F.col("expected_delivery"), at)
    return df.select("order_id", "res_id", "resource_name", F.col("_sup").alias("supplier_id"),
                     "supplier_name", "status", "quantity", "expected_delivery",
                     days.alias("days_overdue")).orderBy(F.desc("days_overdue"), "order_id")


OVERDUE_ORDERS_SQL = """
WITH o AS (SELECT * FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered')
           AND expected_delivery < TIMESTAMP '2026-01-01 00:00:00'),
j AS (SELECT o.*, r.name AS resource_name, coalesce(o.supplier_id, r.supplier_id) AS sup
      FROM o LEFT JOIN resources r ON o.res_id = r.res_id)
SELECT j.order_id, j.res_id, j.resource_name, j.sup AS supplier_id, s.name AS supplier_name,
       j.status, j.quantity, j.expected_delivery,
       datediff('microsecond', j.expected_delivery, TIMESTAMP '2026-01-01 00:00:00') // 86400000000
         AS days_overdue
FROM j LEFT JOIN suppliers s ON j.sup = s.supplier_id
ORDER BY days_overdue DESC, order_id
"""
