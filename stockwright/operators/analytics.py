"""Planning analytics: stock-out risk and supplier scorecards.

Both are built from per-key aggregates combined map-side; neither needs a
window over a whole key or a join that multiplies rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import days_before, days_between, parse_ts, ts_lit
from .reorders import ACTIVE
from .usage_stats import distinct_usage

HISTORY_DAYS = 60
HORIZON_DAYS = 14


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF (Abramowitz and Stegun 26.2.17, error below 7.5e-8)."""
    t = 1.0 / (1.0 + 0.2316419 * F.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937
                                                        + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2.0) / 2.5066282746310002 * poly
    return F.when(z >= 0, 1.0 - tail).otherwise(tail)


def daily_usage_moments(usage_log: DataFrame, as_of, history_days: int) -> DataFrame:
    """Per res_id: sum and sum of squares of daily usage, and active days.

    Days without usage count as zero when the moments are turned into a mean
    and variance over ``history_days``.  Daily totals are an aggregate by
    ``(res_id, day)`` and the moments an aggregate by ``res_id``, so no
    resource's history is gathered in one place.
    """
    as_of = parse_ts(as_of)
    start = days_before(as_of, history_days)
    use = distinct_usage(usage_log.select("log_id", "res_id", "date_used", "quantity_used")
                         .where((F.col("date_used") >= ts_lit(start))
                                & (F.col("date_used") < ts_lit(as_of))))
    daily = use.groupBy("res_id", F.to_date("date_used").alias("_d")).agg(
        F.sum("quantity_used").cast("double").alias("_q"))
    return daily.groupBy("res_id").agg(F.sum("_q").alias("_s"),
                                       F.sum(F.col("_q") ** 2).alias("_s2"),
                                       F.count(F.lit(1)).alias("active_days"))


def _mean_var(n: float):
    mean = F.coalesce(F.col("_s"), F.lit(0.0)) / n
    var = F.greatest(F.coalesce(F.col("_s2"), F.lit(0.0)) / n - mean * mean, F.lit(0.0))
    return mean, var


def stockout_risk_model(resources: DataFrame, usage_log: DataFrame, reorders: DataFrame,
                        as_of=None, history_days: int = HISTORY_DAYS,
                        horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability that demand over the horizon exceeds stock plus due deliveries.

    Daily usage over the last ``history_days`` (days without usage count as
    zero) gives a mean and a variance per resource; demand over ``horizon``
    days is taken as normal with mean ``h * mean`` and variance ``h * var``.
    Supply is the current stock plus active orders due within the horizon.
    The daily totals are an aggregate by ``(res_id, day)`` and the moments an
    aggregate by ``res_id``, so no resource's history is gathered in one place.
    """
    as_of = parse_ts(as_of)
    mom = daily_usage_moments(usage_log, as_of, history_days)
    due = (reorders.where(F.col("status").isin(*ACTIVE)
                          & (F.coalesce(F.col("expected_delivery"), ts_lit(as_of))
                             <= ts_lit(as_of + timedelta(days=horizon_days))))
           .groupBy("res_id").agg(F.sum("quantity").alias("on_order")))
    df = (resources.select("res_id", "stock_level", "threshold")
          .join(mom, "res_id", "left").join(due, "res_id", "left"))
    mean, var = _mean_var(float(history_days))
    h = float(horizon_days)
    supply = F.col("stock_level").cast("double") + F.coalesce(F.col("on_order"), F.lit(0)).cast("double")
    exp_d = mean * h
    sd = F.sqrt(var * h)
    risk = (F.when(sd > 0, 1.0 - normal_cdf((supply - exp_d) / sd))
            .otherwise(F.when(exp_d > supply, 1.0).when(supply <= 0, 1.0).otherwise(0.0)))
    out = df.select(
        "res_id", "stock_level",
        F.coalesce(F.col("on_order"), F.lit(0)).cast("decimal(20,2)").alias("on_order"),
        mean.alias("mean_daily_usage"), F.sqrt(var).alias("sd_daily_usage"),
        F.coalesce(F.col("active_days"), F.lit(0)).alias("active_days"),
        F.lit(horizon_days).alias("horizon_days"), exp_d.alias("expected_demand"),
        F.when(mean > 0, supply / mean).alias("days_of_cover"),
        risk.alias("stockout_risk"))
    band = (F.when(F.col("stockout_risk") >= 0.5, F.lit("HIGH"))
            .when(F.col("stockout_risk") >= 0.1, F.lit("MEDIUM")).otherwise(F.lit("LOW")))
    return out.withColumn("risk_band", band)


def supplier_scorecard(suppliers: DataFrame, reorders: DataFrame,
                       resources: DataFrame) -> DataFrame:
    """Delivery performance and cost per supplier, ranked by a composite score.

    An order belongs to its own supplier, or to its resource's supplier when
    it names none.  On-time means delivered no later than expected; lead
    time is order to delivery in days.  The price index is the mean price of
    the ordered resources relative to their category's mean (1: as dear as the
    category).  The score rewards on-time delivery, completion, speed and low
    prices and penalises cancellation; suppliers with no orders keep null
    metrics and rank last.
    """
    category = F.upper(F.trim("category"))
    usual = resources.groupBy(category.alias("_cat")).agg(F.avg("unit_price").alias("_usual"))
    res = resources.withColumn("_cat", category).join(usual, "_cat", "left").select(
        "res_id", F.col("supplier_id").alias("_rs"), "unit_price",
        F.when(F.col("_usual") > 0, F.col("unit_price") / F.col("_usual")).cast("double")
        .alias("_dear"))
    o = reorders.join(res, "res_id", "left").withColumn(
        "_sup", F.coalesce(F.col("supplier_id"), F.col("_rs")))
    delivered = F.col("status") == "Delivered"
    on_time = delivered & F.col("actual_delivery").isNotNull() & F.col("expected_delivery").isNotNull() \
        & (F.col("actual_delivery") <= F.col("expected_delivery"))
    lead = days_between(F.col("order_date"), F.col("actual_delivery"))
    agg = o.where(F.col("_sup").isNotNull()).groupBy(F.col("_sup").alias("supplier_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("status").isin(*ACTIVE)).alias("open_orders"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(delivered & F.col("actual_delivery").isNotNull()
                   & F.col("expected_delivery").isNotNull()).alias("_timed"),
        F.avg(F.when(delivered & F.col("actual_delivery").isNotNull(), lead)).alias("avg_lead_days"),
        F.sum(F.when(delivered, F.col("quantity") * F.col("unit_price"))).alias("delivered_value"),
        F.avg("unit_price").cast("double").alias("avg_unit_price"),
        F.avg("_dear").alias("price_index"))
    df = suppliers.select("supplier_id", F.col("name").alias("supplier_name")).join(
        agg, "supplier_id", "left")
    on_time_rate = F.when(F.col("_timed") > 0, F.col("on_time") / F.col("_timed"))
    fill_rate = F.when(F.col("orders") > 0, F.col("delivered") / F.col("orders"))
    cancel_rate = F.when(F.col("orders") > 0, F.col("cancelled") / F.col("orders"))
    speed = F.when(F.col("avg_lead_days").isNotNull(),
                   1.0 / (1.0 + F.greatest(F.col("avg_lead_days"), F.lit(0.0)) / 7.0))
    cheapness = 1.0 / (1.0 + F.greatest(F.col("price_index"), F.lit(0.0)))
    parts = [(0.35, on_time_rate), (0.25, fill_rate), (0.15, speed), (0.25, cheapness),
             (-0.1, cancel_rate)]
    score = sum(weight * F.coalesce(part, F.lit(0.0)) for weight, part in parts)
    out = df.select(
        "supplier_id", "supplier_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("orders", "delivered", "cancelled", "open_orders")],
        on_time_rate.alias("on_time_rate"), fill_rate.alias("fill_rate"),
        cancel_rate.alias("cancel_rate"), "avg_lead_days",
        F.col("delivered_value").cast("decimal(30,4)").alias("delivered_value"),
        "avg_unit_price", "price_index",
        F.when(F.col("orders") > 0, score).alias("score"))
    # Ranked by a distributed sort rather than a global rank window.
    return out.orderBy(F.col("score").desc_nulls_last(), "supplier_id")


SERVICE_Z = 1.65  # one-sided normal quantile for a 95 % service level


def reorder_point_advice(resources: DataFrame, usage_log: DataFrame, as_of=None,
                         history_days: int = HISTORY_DAYS, lead_days: int = 7,
                         z: float = SERVICE_Z, band: float = 0.2) -> DataFrame:
    """Suggested reorder point per resource from its daily usage.

    Demand over the lead time has mean ``L * mean`` and standard deviation
    ``sd * sqrt(L)``; the suggested threshold covers it at service level
    ``z`` and is rounded up to a whole unit.  Thresholds more than ``band``
    away from the suggestion are flagged RAISE or LOWER, others KEEP.
    """
    mom = daily_usage_moments(usage_log, as_of, history_days)
    df = resources.select("res_id", "name", "threshold").join(mom, "res_id", "left")
    mean, var = _mean_var(float(history_days))
    lead = float(lead_days)
    safety = z * F.sqrt(var * lead)
    point = F.ceil(mean * lead + safety)
    t = F.col("threshold").cast("double")
    advice = (F.when(t < F.col("suggested_threshold") * (1 - band), F.lit("RAISE"))
              .when(t > F.col("suggested_threshold") * (1 + band), F.lit("LOWER"))
              .otherwise(F.lit("KEEP")))
    out = df.select("res_id", "name", "threshold", mean.alias("mean_daily_usage"),
                    F.sqrt(var).alias("sd_daily_usage"), safety.alias("safety_stock"),
                    point.cast("bigint").alias("suggested_threshold"))
    return out.withColumn("advice", advice)
