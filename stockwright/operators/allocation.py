"""Reorders within what each supplier can take on.

A supplier that can't serve all wanted orders serves them to one common level: every
resource is filled to the same share of the stock it would have after its full order, and
that share is the highest whose cost stays within the supplier's limit.  No other split
leaves the worst-off resource better stocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import days_before, ts_lit
from .reorders import ACTIVE

#: Coverage is searched in steps of 1 / 10 000, ten candidates at a time.
LEVELS = 10_000


def supplier_limits(reorders: DataFrame, resources: DataFrame, as_of=None) -> DataFrame:
    """What each supplier can still take on in the month from ``as_of``: ``supplier_id``, ``value_limit``.

    The value of its orders in its busiest month, cancelled ones left out, less that of the
    active orders of the last 30 days.  Suppliers without priced orders have no row, and so no limit.
    """
    recent = F.col("order_date") >= ts_lit(days_before(as_of, 30))
    own = resources.select("res_id", "unit_price", F.col("supplier_id").alias("usual"))
    value = (reorders.join(own, "res_id").where("unit_price > 0 and quantity > 0 and status != 'Cancelled'")
             .select(F.coalesce("supplier_id", "usual").alias("supplier_id"), F.trunc("order_date", "month").alias("month"),
                     (F.col("quantity") * F.col("unit_price")).alias("value"), (F.col("status").isin(*ACTIVE) & recent).alias("active")))
    months = value.groupBy("supplier_id", "month").agg(F.sum("value").alias("ordered"),
                                                       F.sum(F.when(F.col("active"), F.col("value"))).alias("open"))
    left = F.max("ordered") - F.coalesce(F.sum("open"), F.lit(0))
    return (months.where("supplier_id is not null").groupBy("supplier_id")
            .agg(F.greatest(left, F.lit(0)).cast("decimal(31,4)").alias("value_limit")))


def _granted(level: Column) -> Column:
    """Whole units that bring a resource to ``level``, at most what was wanted."""
    missing = F.ceil(F.col("target") * level / LEVELS - F.col("held"))
    return F.least(F.greatest(missing, F.lit(0)), F.col("wanted")).cast("decimal(10,0)")


def constrained_reorders(orders: DataFrame, limits: DataFrame) -> DataFrame:
    """``orders`` cut to what their suppliers can take on.

    ``orders`` has one row per resource: ``res_id``, ``supplier_id``, ``stock_level``, ``quantity`` (wanted)
    and ``unit_price``.  ``limits`` has ``supplier_id`` and ``value_limit``.  Adds ``granted``
    (whole units), ``cost``, ``value_limit`` and ``coverage``, the share of the full stock
    that the supplier's resources reach.  Orders without a price can't be held against a limit
    and are granted in full, as are those of suppliers without one.

    The level is found digit by digit: each round sums the cost of ten candidates per supplier,
    which combines before the shuffle, so a supplier of very many resources is no hot spot.
    """
    held = F.greatest(F.col("stock_level"), F.lit(0))
    rows = (orders.join(limits, "supplier_id", "left")
            .withColumn("held", held).withColumn("wanted", F.ceil("quantity"))
            .withColumn("target", F.col("held") + F.col("wanted")))
    bound = rows.where("value_limit is not null and unit_price > 0")
    found = limits.where("value_limit is not null").select("supplier_id", "value_limit", F.lit(0).alias("level"))
    step = LEVELS
    while step >= 1:
        costs = [F.coalesce(F.sum(_granted(F.col("level") + step * i) * F.col("unit_price")), F.lit(0)).alias(f"cost_{i}")
                 for i in range(1, 10)]
        sums = bound.join(found.select("supplier_id", "level"), "supplier_id").groupBy("supplier_id", "value_limit", "level").agg(*costs)
        fits = sum((F.col(f"cost_{i}") <= F.col("value_limit")).cast("int") for i in range(1, 10))
        found = sums.select("supplier_id", "value_limit", F.least(F.col("level") + step * fits, F.lit(LEVELS)).alias("level"))
        step //= 10
    cut = F.col("level").isNotNull() & (F.coalesce("unit_price", F.lit(0)) > 0)
    granted = F.when(cut, _granted(F.col("level"))).otherwise(F.col("wanted")).cast("decimal(10,2)")
    return (rows.join(found.select("supplier_id", "level"), "supplier_id", "left")
            .select("res_id", "supplier_id", "quantity", granted.alias("granted"), "unit_price", "value_limit", "level")
            .select("res_id", "supplier_id", "quantity", "granted",
                    (F.col("granted") * F.col("unit_price")).cast("decimal(31,4)").alias("cost"), "value_limit",
                    (F.coalesce("level", F.lit(LEVELS)) / LEVELS).alias("coverage")))
