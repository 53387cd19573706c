"""Stock reports: low-stock report and brief, trailing-month and monthly usage."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import cents, from_cents, round_ratio
from ..functions.timefn import month_bounds, months_before, parse_ts, ts_lit
from .forecast import days_col, trend_cols
from .stock import safe_ratio_col
from .usage_stats import RATE_DAYS, distinct_usage, usage_window_stats

URGENT_DAYS = 7
SOON_DAYS = 14
HIGH_CONSUMPTION = 1000


def _below_pct(resources: DataFrame, pct) -> DataFrame:
    p = F.lit(Decimal(str(pct)))
    return resources.where(F.col("stock_level") * 100 < F.col("threshold") * p)


def low_stock_report(resources: DataFrame, suppliers: DataFrame, usage_log: DataFrame,
                     as_of=None, pct=80, days: float = RATE_DAYS,
                     urgent_days: int = URGENT_DAYS, soon_days: int = SOON_DAYS) -> DataFrame:
    """Resources under ``pct`` % of threshold with supplier, cover, trend and action.

    The usage window is aggregated once for every resource and then joined,
    instead of one forecast lookup per reported row.
    """
    low = _below_pct(resources, pct).select(
        "res_id", "name", "category", "stock_level", "threshold", "supplier_id")
    names = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    stats = usage_window_stats(usage_log, as_of, rate_days=days, trend_days=days)
    df = low.join(names, "supplier_id", "left").join(stats, "res_id", "left")
    trend, change = trend_cols()
    d = days_col()
    action = (F.when(d < urgent_days, F.lit("URGENT_REORDER"))
              .when(d < soon_days, F.lit("SCHEDULE_REORDER")))
    return df.select(
        "res_id", "name", "category", "stock_level", "threshold", "supplier_name",
        d.cast("bigint").alias("days_until_stockout"),
        trend.alias("trend"), change.alias("change_pct"),
        action.alias("action"),
        safe_ratio_col().alias("stock_ratio"),
    ).orderBy(F.col("stock_ratio").asc_nulls_last(), "res_id")


def low_stock_brief(resources: DataFrame, pct=80) -> DataFrame:
    return (_below_pct(resources, pct)
            .select("res_id", "name", "stock_level", "threshold")
            .orderBy("stock_level", "res_id"))


def trailing_month_consumption(usage_log: DataFrame, resources: DataFrame, as_of=None,
                               high: int = HIGH_CONSUMPTION) -> DataFrame:
    """Total, mean and peak usage since one calendar month before ``as_of``.

    Usage is aggregated by ``res_id`` before the join, so the join sees one
    row per resource instead of every usage row.
    """
    start = months_before(parse_ts(as_of), 1)
    use = distinct_usage(usage_log.select("log_id", "res_id", "quantity_used", "date_used")
                         .where(F.col("date_used") >= ts_lit(start)))
    agg = use.groupBy("res_id").agg(
        F.sum("quantity_used").alias("total_consumption"),
        F.count(F.lit(1)).alias("_n"),
        F.max("quantity_used").alias("peak_usage"),
    )
    res = resources.select("res_id", F.col("name").alias("resource_name"), "category")
    df = agg.join(res, "res_id", "inner")
    total = F.col("total_consumption")
    # Exact mean in cents, rounded half away from zero: no double rounding.
    avg = from_cents(round_ratio(cents(total), F.col("_n")), "decimal(16,2)")
    return df.select(
        "res_id", "resource_name", "category",
        total.cast("decimal(20,2)").alias("total_consumption"),
        avg.alias("avg_usage"),
        F.col("peak_usage").cast("decimal(10,2)").alias("peak_usage"),
        (total > high).alias("high_consumption"),
    ).orderBy(F.desc("total_consumption"), "res_id")


def monthly_report(usage_log: DataFrame, resources: DataFrame, as_of=None,
                   month: int | None = None, year: int | None = None) -> DataFrame:
    """Usage per resource name in one calendar month (half-open range filter)."""
    dt = parse_ts(as_of)
    start, end = month_bounds(year or dt.year, month or dt.month)
    use = distinct_usage(usage_log.select("log_id", "res_id", "quantity_used", "date_used")
                         .where((F.col("date_used") >= ts_lit(start))
                                & (F.col("date_used") < ts_lit(end))))
    per_res = use.groupBy("res_id").agg(F.sum("quantity_used").alias("_t"))
    df = per_res.join(resources.select("res_id", "name"), "res_id", "inner")
    return (df.groupBy(F.col("name").alias("resource_name"))
            .agg(F.sum("_t").cast("decimal(20,2)").alias("total_usage")))


# Equivalent SQL (DuckDB) for the default parameters, as_of 2026-01-01 00:00:00.

LOW_STOCK_BRIEF_SQL = """
SELECT res_id, name, stock_level, threshold FROM resources
WHERE stock_level * 100 < threshold * 80 ORDER BY stock_level, res_id
"""

TRAILING_MONTH_CONSUMPTION_SQL = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, quantity_used FROM usage_log
           WHERE date_used >= TIMESTAMP '2025-12-01 00:00:00'),
a AS (SELECT res_id, sum(quantity_used) AS total, count(*) AS n, max(quantity_used) AS peak
      FROM u GROUP BY res_id)
SELECT a.res_id, r.name AS resource_name, r.category,
       CAST(a.total AS DECIMAL(20,2)) AS total_consumption,
       CAST(CAST(sign(a.total) * ((2 * abs(CAST(a.total * 100 AS HUGEINT)) + a.n) // (2 * a.n)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(16,2)) AS avg_usage,
       CAST(a.peak AS DECIMAL(10,2)) AS peak_usage, a.total > 1000 AS high_consumption
FROM a JOIN resources r ON a.res_id = r.res_id
ORDER BY total_consumption DESC, a.res_id
"""

MONTHLY_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, quantity_used FROM usage_log
           WHERE date_used >= TIMESTAMP '2026-01-01 00:00:00'
             AND date_used < TIMESTAMP '2026-02-01 00:00:00')
SELECT r.name AS resource_name, CAST(sum(u.quantity_used) AS DECIMAL(20,2)) AS total_usage
FROM u JOIN resources r ON u.res_id = r.res_id GROUP BY r.name
"""


UNASSIGNED = "UNASSIGNED"


def department_key(col):
    """A department name with case and surrounding blanks folded; blank or null is UNASSIGNED."""
    d = F.initcap(F.lower(F.trim(F.col(col))))
    return F.when(d.isNull() | (d == ""), F.lit(UNASSIGNED)).otherwise(d)


def department_consumption(usage_log: DataFrame) -> DataFrame:
    """Usage per calendar month and department, with each department's share of the month.

    Departments are compared after trimming blanks and folding case, so
    " Transport" and "transport" count together.  Usage is taken once per
    log_id; the monthly totals are one aggregate, and the share divides by
    the month's total from a second, much smaller aggregate.
    """
    use = distinct_usage(usage_log.select("log_id", "res_id", "date_used", "quantity_used",
                                          "department"))
    per = use.groupBy(F.trunc(F.to_date("date_used"), "month").alias("month"),
                      department_key("department").alias("department")).agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.countDistinct("res_id").alias("resources"),
        F.sum("quantity_used").cast("decimal(20,2)").alias("total_used"))
    month = per.groupBy("month").agg(F.sum("total_used").alias("_m"))
    df = per.join(month, "month", "inner")
    share = F.when(F.col("_m") != 0, F.col("total_used").cast("double") / F.col("_m").cast("double"))
    return df.select("month", "department", "usage_rows", "resources", "total_used",
                     share.alias("share_of_month")).orderBy("month", F.desc("total_used"),
                                                            "department")


DEPARTMENT_CONSUMPTION_SQL = """
WITH u AS (SELECT DISTINCT ON (log_id) * FROM usage_log),
d AS (SELECT CAST(date_trunc('month', date_used) AS DATE) AS month,
             CASE WHEN trim(department) IS NULL OR trim(department) = '' THEN 'UNASSIGNED'
                  ELSE upper(substr(lower(trim(department)), 1, 1)) || substr(lower(trim(department)), 2)
             END AS department, res_id, quantity_used FROM u),
p AS (SELECT month, department, count(*) AS usage_rows, count(DISTINCT res_id) AS resources,
             CAST(sum(quantity_used) AS DECIMAL(20,2)) AS total_used FROM d GROUP BY 1, 2),
m AS (SELECT month, sum(total_used) AS mt FROM p GROUP BY month)
SELECT p.*, CASE WHEN m.mt <> 0 THEN CAST(p.total_used AS DOUBLE) / CAST(m.mt AS DOUBLE) END
         AS share_of_month
FROM p JOIN m ON p.month = m.month ORDER BY month, total_used DESC, department
"""


FILLER_QUANTITY = "99999999.99"


def consumption_cost(usage_log: DataFrame, resources: DataFrame) -> DataFrame:
    """Cost of consumption per month, category and department, at today's unit prices.

    Rows without a known price, without a positive quantity or with the column's
    largest value, a filler, cannot be costed; they are counted apart.
    """
    usage = usage_log.select("log_id", "res_id", "date_used", "quantity_used", "department").dropDuplicates(["log_id"])
    rows = usage.join(resources.select("res_id", "category", "unit_price"), "res_id", "left")
    department = F.lower(F.trim("department"))
    costed = F.coalesce((F.col("unit_price") > 0) & (F.col("quantity_used") > 0)
                        & (F.col("quantity_used") != F.lit(FILLER_QUANTITY).cast("decimal(10,2)")), F.lit(False))
    cost = F.when(costed, F.col("quantity_used") * F.col("unit_price"))
    return (rows.groupBy(F.trunc("date_used", "month").alias("month"), "category",
                         F.when(department != "", department).alias("department"))
            .agg(F.count("*").alias("usage_rows"),
                 F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(31,4)").alias("cost"),
                 F.count_if(~costed).alias("uncosted_rows")))


def purchase_cost(reorders: DataFrame, resources: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Orders per month, supplier and status, with their value at today's prices.

    The supplier is the order's own or else its resource's.  Orders without a known price or a
    positive quantity can't be costed and are counted apart.
    """
    own = resources.select("res_id", "unit_price", F.col("supplier_id").alias("usual"))
    rows = reorders.join(own, "res_id", "left")
    costed = F.coalesce((F.col("unit_price") > 0) & (F.col("quantity") > 0), F.lit(False))
    sums = (rows.groupBy(F.trunc("order_date", "month").alias("month"), F.coalesce("supplier_id", "usual").alias("supplier_id"), "status")
            .agg(F.count("*").alias("orders"),
                 F.coalesce(F.sum(F.when(costed, F.col("quantity") * F.col("unit_price"))), F.lit(0)).cast("decimal(31,4)").alias("cost"),
                 F.count_if(~costed).alias("uncosted_orders")))
    names = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return sums.join(names, "supplier_id", "left").select("month", "supplier_id", "status", "supplier_name", "orders", "cost", "uncosted_orders")


def monthly_kpis(usage_log: DataFrame, resources: DataFrame, reorders: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Management's key figures per month: consumption cost and its change, orders, deliveries and denied changes."""
    def month(column: str):
        return F.trunc(column, "month").alias("month")

    delivered = reorders.where("status = 'Delivered' and actual_delivery is not null")
    parts = [
        consumption_cost(usage_log, resources).groupBy("month").agg(F.sum("cost").alias("consumption_cost")),
        reorders.groupBy(month("order_date")).agg(F.count("*").alias("orders_placed")),
        delivered.groupBy(month("actual_delivery")).agg(
            F.count("*").alias("orders_delivered"), F.count("expected_delivery").alias("expected"),
            F.count_if(F.col("actual_delivery") <= F.col("expected_delivery")).alias("on_time")),
        audit_log.where("status = 'DENIED'").groupBy(month("operation_date")).agg(F.count("*").alias("denied_changes")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.join(part, "month", "full")
    rows = rows.fillna(0, ["orders_placed", "orders_delivered", "expected", "on_time", "denied_changes"]).withColumn(
        "consumption_cost", F.coalesce("consumption_cost", F.lit(0)).cast("decimal(31,4)"))
    before = rows.select(F.add_months("month", 1).alias("month"), F.col("consumption_cost").cast("double").alias("before"))
    change = (F.col("consumption_cost").cast("double") - F.col("before")) / F.col("before") * 100
    return rows.join(before, "month", "left").select(
        "month", "consumption_cost", F.when(F.col("before") != 0, change).alias("cost_change_pct"), "orders_placed", "orders_delivered",
        F.when(F.col("expected") > 0, 100.0 * F.col("on_time") / F.col("expected")).alias("on_time_pct"), "denied_changes")


def explosives_usage(usage_log: DataFrame, resources: DataFrame, category: str = "explosives") -> DataFrame:
    """Daily use of each resource of a category, and how much of it was drawn without a named operator."""
    watched = resources.where(F.lower(F.trim("category")) == category).select("res_id", F.col("name").alias("resource_name"))
    rows = usage_log.select("log_id", "res_id", "date_used", "quantity_used", "operator_id").join(watched, "res_id").dropDuplicates(["log_id"])
    named = F.coalesce(F.trim("operator_id") != "", F.lit(False))
    return (rows.groupBy("res_id", F.to_date("date_used").alias("usage_day"), "resource_name")
            .agg(F.count("*").alias("draws"), F.sum("quantity_used").cast("decimal(20,2)").alias("quantity"),
                 F.countDistinct(F.when(named, F.col("operator_id"))).alias("operators"),
                 F.coalesce(F.sum(F.when(~named, F.col("quantity_used"))), F.lit(0)).cast("decimal(20,2)").alias("unnamed_quantity")))
