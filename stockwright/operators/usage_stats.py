"""One pass over the usage log for every per-resource forecast.

Rate, days of cover, reorder size and consumption trend all read the same
look-back window of ``usage_log``.  ``usage_window_stats`` computes every
count and sum they need in one conditional aggregate, so a report that
shows all of them scans usage once instead of looking up each forecast of
each reported resource separately.

Usage rows are taken once per ``log_id``: repeated rows are exact copies.
The de-duplication shuffles by ``log_id``, which spreads a hot resource
over all partitions; the aggregate by ``res_id`` that follows is combined
map-side, so only one partial row per resource and partition crosses the
second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import days_before, parse_ts, ts_lit

RATE_DAYS = 30


def distinct_usage(usage_log: DataFrame) -> DataFrame:
    """Usage rows once per ``log_id`` (copies share the id)."""
    return usage_log.dropDuplicates(["log_id"])


def usage_window_stats(usage_log: DataFrame, as_of=None, rate_days: float = RATE_DAYS,
                       trend_days: float | None = RATE_DAYS) -> DataFrame:
    """Per ``res_id``: counts and totals of the rate window and the trend halves.

    Columns: ``n``/``total`` over ``date_used >= as_of - rate_days``;
    ``n_recent``/``total_recent`` over ``date_used >= as_of - trend_days/2``;
    ``n_earlier``/``total_earlier`` over ``as_of - trend_days <= date_used <=
    as_of - trend_days/2`` (the midpoint counts in both halves).  No upper
    bound: rows dated after ``as_of`` count, so a historical replay must cut
    its input at ``as_of`` first.
    """
    as_of = parse_ts(as_of)
    rate_start = days_before(as_of, rate_days)
    starts = [rate_start]
    if trend_days is not None:
        trend_start = days_before(as_of, trend_days)
        mid = days_before(as_of, trend_days / 2.0)
        starts.append(trend_start)
    scan_start = min(starts)
    rows = (usage_log.select("log_id", "res_id", "date_used", "quantity_used")
            .where(F.col("date_used") >= ts_lit(scan_start)))
    rows = distinct_usage(rows)
    q = F.col("quantity_used")
    d = F.col("date_used")
    in_rate = d >= ts_lit(rate_start)
    aggs = [
        F.count(F.when(in_rate, 1)).alias("n"),
        F.sum(F.when(in_rate, q)).alias("total"),
    ]
    if trend_days is not None:
        in_recent = d >= ts_lit(mid)
        in_earlier = (d >= ts_lit(trend_start)) & (d <= ts_lit(mid))
        aggs += [
            F.count(F.when(in_recent, 1)).alias("n_recent"),
            F.sum(F.when(in_recent, q)).alias("total_recent"),
            F.count(F.when(in_earlier, 1)).alias("n_earlier"),
            F.sum(F.when(in_earlier, q)).alias("total_earlier"),
        ]
    return rows.groupBy("res_id").agg(*aggs)
