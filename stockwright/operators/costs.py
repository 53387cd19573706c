"""Where the money for consumption goes: cost classes and the effect of price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prefix import blocked_running_sum, time_block
from .demand import is_real
from .policy import distinct_changes
from .usage_stats import distinct_usage

#: Cumulative shares of the total cost at which classes A and B end, in percent.
CLASS_ENDS = {"A": 80, "B": 95}


def inventory_cost_classes(resources: DataFrame, usage_log: DataFrame) -> DataFrame:
    """Each resource's consumption cost, stock value, last use and cost class.

    Class A holds the costliest resources that make up 80 % of all consumption, B those up to
    95 %, C the rest and all that cost nothing.  Equal costs rank by ``res_id``.  The running share
    is exact: blocks of similar cost carry their totals over, so no task ranks all resources.
    """
    rows = distinct_usage(usage_log.select("log_id", "res_id", "date_used", "quantity_used"))
    last = rows.groupBy("res_id").agg(F.max("date_used").alias("last_used"),
                                      F.sum(F.when(is_real(), F.col("quantity_used"))).cast("decimal(20,2)").alias("used"))
    price = F.col("unit_price")
    cost = F.when((price > 0) & F.col("used").isNotNull(), F.col("used") * price).otherwise(0).cast("decimal(31,4)")
    costs = (resources.select("res_id", "stock_level", "unit_price").join(last, "res_id", "left")
             .select("res_id", cost.alias("consumption_cost"),
                     (F.col("stock_level") * price).cast("decimal(21,4)").alias("stock_value"), "last_used"))
    costly = costs.where("consumption_cost > 0").select("res_id", "consumption_cost")
    total = costly.agg(F.sum("consumption_cost").cast("decimal(35,4)")).scalar()
    # Twenty blocks for every power of ten, highest first.
    similar = -F.floor(20 * F.log10(F.col("consumption_cost").cast("double")))
    upto = blocked_running_sum(costly, [], similar, [F.desc("consumption_cost"), F.asc("res_id")], F.col("consumption_cost"), "upto")
    before = (F.col("upto") - F.col("consumption_cost")).cast("decimal(35,4)")
    named = F.lit("C")
    for name, percent in reversed(CLASS_ENDS.items()):
        named = F.when(before * 100 < total * percent, F.lit(name)).otherwise(named)
    classes = upto.select("res_id", named.alias("cost_class"))
    return costs.join(classes, "res_id", "left").select(
        "res_id", "consumption_cost", "stock_value", "last_used", F.coalesce("cost_class", F.lit("C")).alias("cost_class"))


def price_at(rows: DataFrame, row_changes: DataFrame, at: str, times: DataFrame | None = None) -> DataFrame:
    """``rows`` (with ``res_id``) and the ``price_then`` in force at the time in column ``at``, by the change feed.

    That is the price set by the last change up to then, or else the one that the first later
    change replaced; null if the feed has neither.  Changes without a price are passed over.
    Rows and changes are looked through together in weeks, so a resource with very many of both
    is split.  Each week begins with the prices that hold from outside it.  ``times`` may name a
    table that has the same resources and times as ``rows`` and is cheaper to read twice.
    """
    week = time_block("_at", 7 * 24 * 3600).alias("_week")
    changes = distinct_changes(row_changes).where("table_name = 'RESOURCES' and record_id is not null and change_ts is not null").select(
        F.col("record_id").alias("res_id"), F.col("change_ts").alias("_at"), F.col("change_id").alias("_id"),
        F.when(F.col("after.unit_price") > 0, F.col("after.unit_price")).alias("_new"),
        F.when(F.col("before.unit_price") > 0, F.col("before.unit_price")).alias("_old")).where("_new is not null or _old is not null")
    changes = changes.select("*", week)
    spans = (times if times is not None else rows).select("res_id", F.col(at).alias("_at")).select("res_id", week).distinct()
    key = F.struct("_at", "_id")
    ends = spans.unionByName(changes, allowMissingColumns=True).groupBy("res_id", "_week").agg(
        F.max_by("_new", F.when(F.col("_new").isNotNull(), key)).alias("_last"),
        F.min_by("_old", F.when(F.col("_old").isNotNull(), key)).alias("_first"))
    weeks = Window.partitionBy("res_id").rowsBetween(Window.unboundedPreceding, -1)
    outside = ends.select("res_id", "_week", F.last("_last", ignorenulls=True).over(weeks.orderBy("_week")).alias("_new"),
                          F.last("_first", ignorenulls=True).over(weeks.orderBy(F.desc("_week"))).alias("_old"))
    both = (rows.withColumn("_at", F.col(at)).where("res_id is not null and _at is not null").select("*", week, F.lit(1).alias("_row"))
            .unionByName(changes.unionByName(outside, allowMissingColumns=True).withColumn("_row", F.lit(0)), allowMissingColumns=True))
    # What holds from outside has no time and comes first both ways.  At one time changes come before rows.
    within = Window.partitionBy("res_id", "_week").rowsBetween(Window.unboundedPreceding, -1)
    since = F.last("_new", ignorenulls=True).over(within.orderBy(F.asc_nulls_first("_at"), "_row", "_id"))
    until = F.last("_old", ignorenulls=True).over(within.orderBy(F.desc_nulls_first("_at"), F.desc("_row"), F.desc("_id")))
    return (both.withColumn("price_then", F.coalesce(since, until)).where("_row = 1").select(*rows.columns, "price_then"))


def price_variance(usage_log: DataFrame, resources: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Per resource and month: consumption cost at the prices of the day and at today's, and the difference.

    Counts usage of known resources with a price today and a real quantity.  Today's price joins
    the monthly sums, not the single rows.
    """
    real = usage_log.select("log_id", "res_id", "date_used", "quantity_used").where(is_real())
    priced = price_at(distinct_usage(real).drop("log_id"), row_changes, "date_used", times=real)
    used, then, now = F.col("quantity_used"), F.col("price_then"), F.col("unit_price")
    monthly = priced.groupBy("res_id", F.trunc("date_used", "month").alias("month")).agg(
        F.sum(used).cast("decimal(20,2)").alias("used"), F.sum(used * then).cast("decimal(31,4)").alias("known"),
        F.sum(F.when(then.isNull(), used)).cast("decimal(20,2)").alias("rest"))
    cost_then = F.coalesce("known", F.lit(0)) + F.coalesce(F.col("rest") * now, F.lit(0))
    return (monthly.join(resources.where("unit_price > 0").select("res_id", "unit_price"), "res_id").groupBy("res_id", "month")
            .agg(F.sum("used").cast("decimal(20,2)").alias("quantity"),
                 F.sum(cost_then.cast("decimal(31,4)")).cast("decimal(31,4)").alias("cost_then"),
                 F.sum((F.col("used") * now).cast("decimal(31,4)")).cast("decimal(31,4)").alias("cost_now"))
            .withColumn("price_effect", (F.col("cost_now") - F.col("cost_then")).cast("decimal(32,4)")))
