"""Window analytics over the last week of usage.

All three take usage once per ``log_id`` with ``date_used >= as_of - days``
(no upper bound); the filter runs before the windows and reaches the scan.

``running_total`` and ``daily_rank`` avoid putting a hot resource or a whole
day into one window partition:

* the running total is split into hour blocks.  Block totals are a small
  aggregate whose prefix sums give each block its carry-in, and the RANGE
  window then runs inside ``(res_id, hour)`` partitions.  Peers tied on
  ``date_used`` always fall in the same hour, so the RANGE semantics hold.
* the rank is ``1 + rows of the same day with a larger quantity``.  It is
  computed over ``(day, quantity)`` counts, a map-side combined aggregate
  that is at most as large as the input and usually far smaller, and then
  joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prefix import blocked_running_sum, time_block
from ..functions.timefn import days_before, parse_ts, ts_lit
from .usage_stats import distinct_usage

WEEK_DAYS = 7
COLS = ["log_id", "res_id", "date_used", "quantity_used"]


def recent_usage(usage_log: DataFrame, as_of=None, days: float = WEEK_DAYS) -> DataFrame:
    start = days_before(parse_ts(as_of), days)
    return distinct_usage(usage_log.select(*COLS).where(F.col("date_used") >= ts_lit(start)))


def running_total(usage_log: DataFrame, as_of=None, days: float = WEEK_DAYS) -> DataFrame:
    rows = recent_usage(usage_log, as_of, days)
    out = blocked_running_sum(rows, ["res_id"], time_block("date_used"), ["date_used"],
                              F.col("quantity_used"), "running_total", frame="range")
    return out.select(*COLS, F.col("running_total").cast("decimal(20,2)"))


def moving_avg(usage_log: DataFrame, as_of=None, days: float = WEEK_DAYS) -> DataFrame:
    """Mean of each row and the two rows before it per res_id, by (date_used, log_id).

    Rows are windowed inside ``(res_id, hour)`` blocks.  The first two rows of
    a block take their missing neighbours from a table of one row per block
    (its row count and last two quantities) looked up over the blocks of the
    resource, so a hot resource is split into hour-sized partitions.
    """
    order = ["date_used", "log_id"]
    q = F.col("quantity_used")
    rows = recent_usage(usage_log, as_of, days).withColumn("_day", time_block("date_used"))
    wb = Window.partitionBy("res_id", "_day").orderBy(*order)
    rows = (rows.withColumn("_rn", F.row_number().over(wb))
            .withColumn("_l1", F.lag(q, 1).over(wb)).withColumn("_l2", F.lag(q, 2).over(wb))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("res_id", "_day"))))
    blocks = rows.groupBy("res_id", "_day").agg(
        F.max("_n").alias("_bn"),
        F.max(F.when(F.col("_rn") == F.col("_n"), q)).alias("_last"),
        F.max(F.when(F.col("_rn") == F.col("_n") - 1, q)).alias("_second"))
    wd = Window.partitionBy("res_id").orderBy("_day")
    carry = blocks.select(
        "res_id", "_day",
        F.lag("_last", 1).over(wd).alias("_c1"),
        F.when(F.lag("_bn", 1).over(wd) >= 2, F.lag("_second", 1).over(wd))
        .otherwise(F.lag("_last", 2).over(wd)).alias("_c2"))
    df = rows.join(carry, ["res_id", "_day"], "inner")
    rn = F.col("_rn")
    a = F.when(rn == 1, F.col("_c1")).otherwise(F.col("_l1"))
    b = F.when(rn == 1, F.col("_c2")).when(rn == 2, F.col("_c1")).otherwise(F.col("_l2"))
    total = q + F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    n = 1 + a.isNotNull().cast("int") + b.isNotNull().cast("int")
    return df.select(*COLS, (total.cast("double") / n).alias("moving_avg"))


def daily_rank(usage_log: DataFrame, as_of=None, days: float = WEEK_DAYS) -> DataFrame:
    rows = recent_usage(usage_log, as_of, days).withColumn("_day", F.to_date("date_used"))
    per_q = rows.groupBy("_day", "quantity_used").agg(F.count(F.lit(1)).alias("_c"))
    larger = (Window.partitionBy("_day").orderBy(F.desc("quantity_used"))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_q.select("_day", "quantity_used",
                         (F.coalesce(F.sum("_c").over(larger), F.lit(0)) + 1)
                         .cast("int").alias("daily_rank"))
    return rows.join(ranks, ["_day", "quantity_used"], "inner").select(*COLS, "daily_rank")


# Equivalent SQL (DuckDB) for as_of 2026-01-01 00:00:00 and a 7-day look-back.

_WEEK = """
WITH u AS (SELECT DISTINCT ON (log_id) log_id, res_id, date_used, quantity_used
           FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-25 00:00:00')
"""

RUNNING_TOTAL_SQL = _WEEK + """
SELECT log_id, res_id, date_used, quantity_used,
       CAST(sum(quantity_used) OVER (PARTITION BY res_id ORDER BY date_used
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total
FROM u
"""

MOVING_AVG_SQL = _WEEK + """
SELECT log_id, res_id, date_used, quantity_used,
       avg(CAST(quantity_used AS DOUBLE)) OVER (PARTITION BY res_id ORDER BY date_used, log_id
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM u
"""

DAILY_RANK_SQL = _WEEK + """
SELECT log_id, res_id, date_used, quantity_used,
       CAST(rank() OVER (PARTITION BY CAST(date_used AS DATE) ORDER BY quantity_used DESC) AS INTEGER)
         AS daily_rank
FROM u
"""
