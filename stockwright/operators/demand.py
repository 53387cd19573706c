"""Demand forecasts with quantiles, fitted to daily usage and graded on later usage.

Most resources are used on few days and in very different amounts, so their total over a
week is skewed: often small, now and then large.  A gamma distribution follows that shape,
and the total of several independent days is again one, with as many times the shape.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import days_before, parse_ts, ts_lit
from .analytics import daily_usage_moments
from .reports import FILLER_QUANTITY

HISTORY_DAYS = 122
#: Lead time and cover period, in days.
HORIZONS = (7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def is_real() -> Column:
    """Whether a quantity used is no correction (zero or less) and no filler (the column's largest value)."""
    return (F.col("quantity_used") > 0) & (F.col("quantity_used") != F.lit(FILLER_QUANTITY).cast("decimal(10,2)"))


def fit_demand(resources: DataFrame, usage_log: DataFrame, as_of=None, history_days: int = HISTORY_DAYS) -> DataFrame:
    """The model: per ``res_id`` the ``daily_mean`` and ``daily_variance`` of usage before ``as_of``, and its ``shape`` a day.

    Days without usage count as zero.  A resource without usage has mean 0 and no shape.
    """
    moments = daily_usage_moments(usage_log.where(is_real()), as_of, history_days)
    mean = F.coalesce("_s", F.lit(0.0)) / history_days
    variance = F.greatest(F.coalesce("_s2", F.lit(0.0)) / history_days - mean * mean, F.lit(0.0))
    return (resources.select("res_id").join(moments, "res_id", "left")
            .select("res_id", mean.alias("daily_mean"), variance.alias("daily_variance"))
            .withColumn("shape", F.when(F.col("daily_variance") > 0, F.col("daily_mean") ** 2 / F.col("daily_variance"))))


def _gamma_quantile(mean: Column, shape: Column, p: float) -> Column:
    """Quantile of a gamma distribution by its cube root, which is nearly normal (Wilson and Hilferty)."""
    z = NormalDist().inv_cdf(p)
    root = F.greatest(1 - 1 / (9 * shape) + z / (3 * F.sqrt(shape)), F.lit(0.0))
    return mean * root ** 3


def normal_quantile(mean: Column, variance: Column, p: float) -> Column:
    """Quantile of a normal distribution, cut at 0: the yardstick for the forecast."""
    return F.greatest(mean + NormalDist().inv_cdf(p) * F.sqrt(variance), F.lit(0.0))


def forecast_demand(model: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Quantiles of the total usage in each of ``horizons`` days ahead, per resource.

    Quantiles grow with their probability and with the horizon.
    """
    parts = []
    for name, p in QUANTILES.items():
        longest = F.lit(0.0)
        for days in horizons:
            mean = F.col("daily_mean") * days
            value = F.coalesce(_gamma_quantile(mean, F.col("shape") * days, p), mean)
            longest = F.greatest(longest, value)
            parts.append(longest.alias(f"{name}_{days}"))
    wide = model.select("res_id", *parts)
    rows = F.array(*[F.struct(F.lit(days).alias("horizon_days"), *[F.col(f"{name}_{days}").alias(name) for name in QUANTILES])
                     for days in horizons])
    return wide.select("res_id", F.explode(rows).alias("_f")).select("res_id", "_f.*")


def with_actual(forecast: DataFrame, later_usage: DataFrame, as_of=None, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """``forecast`` with what was ``actual``ly used in its days from ``as_of``."""
    start = parse_ts(as_of)
    later = later_usage.where((F.col("date_used") >= ts_lit(start)) & (F.col("date_used") < ts_lit(days_before(start, -max(horizons)))))
    sums = [F.sum(F.when(F.col("date_used") < ts_lit(days_before(start, -days)), F.col("quantity_used"))).alias(f"_{days}")
            for days in horizons]
    used = later.groupBy("res_id").agg(*sums)
    actual = F.coalesce(*[F.when(F.col("horizon_days") == days, F.col(f"_{days}")) for days in horizons], F.lit(0))
    return forecast.join(used, "res_id", "left").select(*forecast.columns, actual.cast("decimal(20,2)").alias("actual"))


def quantile_loss(quantile: Column, actual: Column, p: float) -> Column:
    missed = actual.cast("double") - quantile
    return F.greatest(p * missed, (p - 1) * missed)


def forecast_losses(graded: DataFrame, model: DataFrame) -> DataFrame:
    """Quantile loss per horizon and quantile, beside that of a normal distribution with the same moments."""
    rows = graded.join(model.select("res_id", "daily_mean", "daily_variance"), "res_id")
    days = F.col("horizon_days")
    losses = F.array(*[
        F.struct(F.lit(name).alias("quantile"), quantile_loss(F.col(name), F.col("actual"), p).alias("loss"),
                 quantile_loss(normal_quantile(F.col("daily_mean") * days, F.col("daily_variance") * days, p), F.col("actual"), p)
                 .alias("normal_loss"))
        for name, p in QUANTILES.items()])
    return (rows.select("horizon_days", F.explode(losses).alias("_l")).groupBy("horizon_days", "_l.quantile")
            .agg(F.sum("_l.loss").alias("loss"), F.sum("_l.normal_loss").alias("normal_loss")).orderBy("horizon_days", "quantile"))
