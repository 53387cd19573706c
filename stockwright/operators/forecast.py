"""Per-resource forecasts: usage rate, days of cover, reorder size, trend.

Each forecast is a left join of ``resources`` to the shared usage aggregate
followed by column arithmetic; there is no per-resource lookup.  Divisions
are carried out on whole cents so that truncation and rounding are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import WIDE, cents, div_trunc, reorder_qty, round_ratio
from .usage_stats import RATE_DAYS, usage_window_stats

TREND_BAND_PCT = 10

INCREASING = "INCREASING"
DECREASING = "DECREASING"
STABLE = "STABLE"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"


def _with_stats(resources: DataFrame, stats: DataFrame) -> DataFrame:
    return resources.join(stats, "res_id", "left")


def rate_col() -> Column:
    n = F.coalesce(F.col("n"), F.lit(0))
    return F.when(n > 0, F.col("total").cast("double") / n).otherwise(F.lit(0.0))


def days_col() -> Column:
    """``trunc(stock * n / S)``, null when there is no positive usage."""
    n = F.col("n")
    s = cents(F.col("total"))
    ok = (n > 0) & (s > 0)
    return F.when(ok, div_trunc(cents("stock_level") * n.cast(WIDE), s))


def reorder_col(cover_days=30, lead_days=7, floor_factor=2) -> Column:
    return reorder_qty(cents(F.col("total")), F.col("n"), F.col("threshold"),
                       cover_days, lead_days, floor_factor)


def trend_cols(band_pct: int = TREND_BAND_PCT) -> tuple[Column, Column]:
    """(trend, change_pct) from the recent and earlier halves.

    ``p = (recent - earlier) / earlier * 100`` with recent = 0 when the
    recent half is empty.  The class is judged on the unrounded ``p`` by
    cross-multiplication; ``change_pct`` is ``p`` rounded half away from
    zero to one decimal.
    """
    nr = F.coalesce(F.col("n_recent"), F.lit(0)).cast(WIDE)
    ne = F.coalesce(F.col("n_earlier"), F.lit(0)).cast(WIDE)
    sr = F.coalesce(cents(F.col("total_recent")), F.lit(0).cast(WIDE))
    se = F.coalesce(cents(F.col("total_earlier")), F.lit(0).cast(WIDE))
    no_base = (ne == 0) | (se <= 0)
    # p = 100 * diff / base with diff = sr*ne - se*nr and base = se*nr (> 0).
    diff = sr * ne - se * nr
    base = se * nr
    pct_x10 = F.when(nr > 0, round_ratio(diff * 1000, base)).otherwise(F.lit(-1000))
    up = F.when(nr > 0, diff * 100 > base * band_pct).otherwise(F.lit(False))
    down = F.when(nr > 0, diff * 100 < -(base * band_pct)).otherwise(F.lit(-100 < -band_pct))
    trend = (F.when(no_base, F.lit(INSUFFICIENT_DATA))
             .when(up, F.lit(INCREASING))
             .when(down, F.lit(DECREASING))
             .otherwise(F.lit(STABLE)))
    change = F.when(no_base, F.lit(None).cast("double")).otherwise(pct_x10.cast("double") / 10.0)
    return trend, change


def usage_rate(resources: DataFrame, usage_log: DataFrame, as_of=None,
               days: float = RATE_DAYS) -> DataFrame:
    stats = usage_window_stats(usage_log, as_of, rate_days=days, trend_days=None)
    df = _with_stats(resources.select("res_id"), stats)
    return df.select(
        "res_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("usage_rows"),
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(20,2)").alias("usage_total"),
        rate_col().alias("rate"),
    )


def days_until_stockout(resources: DataFrame, usage_log: DataFrame, as_of=None,
                        days: float = RATE_DAYS) -> DataFrame:
    stats = usage_window_stats(usage_log, as_of, rate_days=days, trend_days=None)
    df = _with_stats(resources.select("res_id", "stock_level"), stats)
    return df.select("res_id", days_col().cast("bigint").alias("days"))


def reorder_quantity(resources: DataFrame, usage_log: DataFrame, as_of=None,
                     days: float = RATE_DAYS, cover_days=30, lead_days=7,
                     floor_factor=2) -> DataFrame:
    stats = usage_window_stats(usage_log, as_of, rate_days=days, trend_days=None)
    df = _with_stats(resources.select("res_id", "threshold"), stats)
    return df.select("res_id", reorder_col(cover_days, lead_days, floor_factor)
                     .cast("bigint").alias("reorder_qty"))


def consumption_trend(resources: DataFrame, usage_log: DataFrame, as_of=None,
                      days: float = RATE_DAYS, band_pct: int = TREND_BAND_PCT) -> DataFrame:
    stats = usage_window_stats(usage_log, as_of, rate_days=days, trend_days=days)
    df = _with_stats(resources.select("res_id"), stats)
    trend, change = trend_cols(band_pct)
    return df.select("res_id", trend.alias("trend"), change.alias("change_pct"))


SUFFICIENT = "SUFFICIENT_STOCK"
WARNING = "WARNING"
INSUFFICIENT = "INSUFFICIENT_STOCK"
ERROR = "ERROR"


def validate_stock(requests: DataFrame, resources: DataFrame,
                   quantity_col: str = "quantity_used") -> DataFrame:
    """Independent check of each request against the snapshot; consumes nothing.

    ``requests`` has ``request_id``, ``res_id`` and the needed quantity in
    ``quantity_col`` (usage requests, or a table of stock checks with
    ``quantity_needed``); repeated request ids are copies.
    """
    req = (requests.select("request_id", "res_id", F.col(quantity_col).alias("quantity_used"))
           .dropDuplicates(["request_id"]))
    res = resources.select("res_id", "stock_level", "threshold", "name",
                           F.lit(True).alias("_known"))
    df = req.join(res, "res_id", "left")
    q = F.col("quantity_used")
    verdict = (F.when(F.col("_known").isNull(), F.lit(ERROR))
               .when(q > F.col("stock_level"), F.lit(INSUFFICIENT))
               .when(F.col("stock_level") - q < F.col("threshold"), F.lit(WARNING))
               .otherwise(F.lit(SUFFICIENT)))
    return df.select("request_id", "res_id", verdict.alias("verdict"),
                     "stock_level", "name")


def stock_status_col(ratio_low: Decimal = Decimal("1.5")) -> Column:
    s, t = F.col("stock_level"), F.col("threshold")
    return (F.when(s < t, F.lit("BELOW THRESHOLD"))
            .when(s < t * F.lit(ratio_low), F.lit("LOW"))
            .otherwise(F.lit("OK")))


def resource_forecast(resources: DataFrame, usage_log: DataFrame, as_of=None,
                      days: float = RATE_DAYS) -> DataFrame:
    """Every forecast of a resource in one row, from one scan of usage."""
    stats = usage_window_stats(usage_log, as_of, rate_days=days, trend_days=days)
    df = _with_stats(resources.select("res_id", "stock_level", "threshold"), stats)
    trend, change = trend_cols()
    return df.select(
        "res_id",
        stock_status_col().alias("stock_status"),
        rate_col().alias("rate"),
        days_col().cast("bigint").alias("days_until_stockout"),
        reorder_col().cast("bigint").alias("reorder_quantity"),
        trend.alias("trend"),
        change.alias("change_pct"),
    )


# Equivalent SQL (DuckDB) for the default parameters, as_of 2026-01-01 00:00:00.
# Tests compare the operators with these statements over the same tables.

_WINDOW_USAGE = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, date_used, quantity_used
           FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-02 00:00:00'),
s AS (SELECT res_id, count(*) AS n, sum(quantity_used) AS total FROM u GROUP BY res_id)
"""

USAGE_RATE_SQL = _WINDOW_USAGE + """
SELECT r.res_id, coalesce(s.n, 0) AS usage_rows,
       CAST(coalesce(s.total, 0) AS DECIMAL(20,2)) AS usage_total,
       CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(s.total AS DOUBLE) / s.n ELSE 0.0 END AS rate
FROM resources r LEFT JOIN s ON r.res_id = s.res_id
"""

DAYS_UNTIL_STOCKOUT_SQL = _WINDOW_USAGE + """
SELECT r.res_id,
       CAST(CASE WHEN s.n > 0 AND s.total > 0
            THEN CAST(r.stock_level * 100 AS HUGEINT) * s.n // CAST(s.total * 100 AS HUGEINT)
            END AS BIGINT) AS days
FROM resources r LEFT JOIN s ON r.res_id = s.res_id
"""

REORDER_QUANTITY_SQL = _WINDOW_USAGE + """,
x AS (SELECT r.res_id,
             CASE WHEN coalesce(s.n, 0) > 0
                  THEN greatest(37 * CAST(s.total * 100 AS HUGEINT),
                                2 * CAST(r.threshold * 100 AS HUGEINT) * s.n)
                  ELSE greatest(CAST(0 AS HUGEINT), 2 * CAST(r.threshold * 100 AS HUGEINT)) END AS num,
             CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(100 AS HUGEINT) * s.n
                  ELSE CAST(100 AS HUGEINT) END AS den
      FROM resources r LEFT JOIN s ON r.res_id = s.res_id)
SELECT res_id, CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS BIGINT) AS reorder_qty FROM x
"""

VALIDATE_STOCK_SQL = """
WITH q AS (SELECT DISTINCT ON (request_id) request_id, res_id, quantity_used FROM usage_requests)
SELECT q.request_id, q.res_id,
       CASE WHEN r.res_id IS NULL THEN 'ERROR'
            WHEN q.quantity_used > r.stock_level THEN 'INSUFFICIENT_STOCK'
            WHEN r.stock_level - q.quantity_used < r.threshold THEN 'WARNING'
            ELSE 'SUFFICIENT_STOCK' END AS verdict,
       r.stock_level, r.name
FROM q LEFT JOIN resources r ON q.res_id = r.res_id
"""

CONSUMPTION_TREND_SQL = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, date_used, quantity_used
           FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-02 00:00:00'),
s AS (SELECT res_id,
        count(*) FILTER (WHERE date_used >= TIMESTAMP '2025-12-17 00:00:00') AS nr,
        coalesce(sum(quantity_used) FILTER (WHERE date_used >= TIMESTAMP '2025-12-17 00:00:00'), 0) AS sr,
        count(*) FILTER (WHERE date_used <= TIMESTAMP '2025-12-17 00:00:00') AS ne,
        coalesce(sum(quantity_used) FILTER (WHERE date_used <= TIMESTAMP '2025-12-17 00:00:00'), 0) AS se
      FROM u GROUP BY res_id),
x AS (SELECT r.res_id, coalesce(nr, 0) AS nr, coalesce(ne, 0) AS ne,
             CAST(coalesce(sr, 0) * 100 AS HUGEINT) AS src, CAST(coalesce(se, 0) * 100 AS HUGEINT) AS sec
      FROM resources r LEFT JOIN s ON r.res_id = s.res_id),
y AS (SELECT *, src * ne - sec * nr AS diff, sec * nr AS base FROM x)
SELECT res_id,
       CASE WHEN ne = 0 OR sec <= 0 THEN 'INSUFFICIENT_DATA'
            WHEN nr = 0 THEN 'DECREASING'
            WHEN diff * 100 > base * 10 THEN 'INCREASING'
            WHEN diff * 100 < -(base * 10) THEN 'DECREASING'
            ELSE 'STABLE' END AS trend,
       CASE WHEN ne = 0 OR sec <= 0 THEN NULL
            WHEN nr = 0 THEN -100.0
            ELSE CAST(sign(diff) * ((2 * abs(diff * 1000) + base) // (2 * base)) AS DOUBLE) / 10 END
         AS change_pct
FROM y
"""

# Usage aggregates of the rate window and the two trend halves, and the
# exact trend class and percentage over them (shared by the SQL below).
_WINDOW_AND_TREND = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, date_used, quantity_used
           FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-02 00:00:00'),
s AS (SELECT res_id, count(*) AS n, sum(quantity_used) AS total,
        count(*) FILTER (WHERE date_used >= TIMESTAMP '2025-12-17 00:00:00') AS nr,
        coalesce(sum(quantity_used) FILTER (WHERE date_used >= TIMESTAMP '2025-12-17 00:00:00'), 0) AS sr,
        count(*) FILTER (WHERE date_used <= TIMESTAMP '2025-12-17 00:00:00') AS ne,
        coalesce(sum(quantity_used) FILTER (WHERE date_used <= TIMESTAMP '2025-12-17 00:00:00'), 0) AS se
      FROM u GROUP BY res_id)
"""
_TREND = """
       CASE WHEN ne = 0 OR sec <= 0 THEN 'INSUFFICIENT_DATA'
            WHEN nr = 0 THEN 'DECREASING'
            WHEN diff * 100 > base * 10 THEN 'INCREASING'
            WHEN diff * 100 < -(base * 10) THEN 'DECREASING'
            ELSE 'STABLE' END AS trend,
       CASE WHEN ne = 0 OR sec <= 0 THEN NULL
            WHEN nr = 0 THEN -100.0
            ELSE CAST(sign(diff) * ((2 * abs(diff * 1000) + base) // (2 * base)) AS DOUBLE) / 10 END
         AS change_pct"""

LOW_STOCK_REPORT_SQL = _WINDOW_AND_TREND + """,
x AS (SELECT r.res_id, r.name, r.category, r.stock_level, r.threshold, p.name AS supplier_name,
             CASE WHEN s.n > 0 AND s.total > 0
                  THEN CAST(r.stock_level * 100 AS HUGEINT) * s.n // CAST(s.total * 100 AS HUGEINT)
             END AS days,
             coalesce(s.nr, 0) AS nr, coalesce(s.ne, 0) AS ne,
             CAST(coalesce(s.sr, 0) * 100 AS HUGEINT) AS src,
             CAST(coalesce(s.se, 0) * 100 AS HUGEINT) AS sec
      FROM resources r LEFT JOIN suppliers p ON r.supplier_id = p.supplier_id
      LEFT JOIN s ON r.res_id = s.res_id
      WHERE r.stock_level * 100 < r.threshold * 80),
y AS (SELECT *, src * ne - sec * nr AS diff, sec * nr AS base FROM x)
SELECT res_id, name, category, stock_level, threshold, supplier_name,
       CAST(days AS BIGINT) AS days_until_stockout,""" + _TREND + """,
       CASE WHEN days < 7 THEN 'URGENT_REORDER' WHEN days < 14 THEN 'SCHEDULE_REORDER' END AS action,
       CASE WHEN threshold <> 0 THEN CAST(stock_level AS DOUBLE) / CAST(threshold AS DOUBLE) END
         AS stock_ratio
FROM y ORDER BY stock_ratio NULLS LAST, res_id
"""

RESOURCE_FORECAST_SQL = _WINDOW_AND_TREND + """,
x AS (SELECT r.res_id, r.stock_level, r.threshold, coalesce(s.n, 0) AS n, s.total,
             coalesce(s.nr, 0) AS nr, coalesce(s.ne, 0) AS ne,
             CAST(coalesce(s.sr, 0) * 100 AS HUGEINT) AS src,
             CAST(coalesce(s.se, 0) * 100 AS HUGEINT) AS sec,
             CASE WHEN coalesce(s.n, 0) > 0
                  THEN greatest(37 * CAST(s.total * 100 AS HUGEINT),
                                2 * CAST(r.threshold * 100 AS HUGEINT) * s.n)
                  ELSE greatest(CAST(0 AS HUGEINT), 2 * CAST(r.threshold * 100 AS HUGEINT)) END AS num,
             CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(100 AS HUGEINT) * s.n
                  ELSE CAST(100 AS HUGEINT) END AS den
      FROM resources r LEFT JOIN s ON r.res_id = s.res_id),
y AS (SELECT *, src * ne - sec * nr AS diff, sec * nr AS base FROM x)
SELECT res_id,
       CASE WHEN stock_level < threshold THEN 'BELOW THRESHOLD'
            WHEN stock_level < 1.5 * threshold THEN 'LOW' ELSE 'OK' END AS stock_status,
       CASE WHEN n > 0 THEN CAST(total AS DOUBLE) / n ELSE 0.0 END AS rate,
       CAST(CASE WHEN n > 0 AND total > 0
            THEN CAST(stock_level * 100 AS HUGEINT) * n // CAST(total * 100 AS HUGEINT) END AS BIGINT)
         AS days_until_stockout,
       CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS BIGINT) AS reorder_quantity,""" \
    + _TREND + """
FROM y
"""

REQUEST_REORDERS_UNCHECKED_SQL = _WINDOW_USAGE + """,
q AS (SELECT DISTINCT ON (request_id) * FROM reorder_requests),
x AS (SELECT q.request_id, q.res_id, q.requested_at, q.approved_by,
             CASE WHEN coalesce(s.n, 0) > 0
                  THEN greatest(37 * CAST(s.total * 100 AS HUGEINT),
                                2 * CAST(r.threshold * 100 AS HUGEINT) * s.n)
                  ELSE greatest(CAST(0 AS HUGEINT), 2 * CAST(r.threshold * 100 AS HUGEINT)) END AS num,
             CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(100 AS HUGEINT) * s.n
                  ELSE CAST(100 AS HUGEINT) END AS den
      FROM q JOIN resources r ON q.res_id = r.res_id LEFT JOIN s ON r.res_id = s.res_id)
SELECT request_id, res_id,
       CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(10,2)) AS quantity,
       'Pending' AS status, requested_at AS order_date, approved_by,
       CAST(NULL AS TIMESTAMP) AS expected_delivery
FROM x
"""
