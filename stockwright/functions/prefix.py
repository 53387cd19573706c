"""Running sums that do not put a hot key into one window partition.

A plain ``sum().over(partitionBy(key).orderBy(..))`` sends every row of a
key to one task.  ``blocked_running_sum`` cuts each key's sequence into
blocks (for example hours), sums each block (a map-side combined
aggregate), takes prefix sums over the small table of block totals to get
each block's carry-in, and runs the window only inside ``(key, block)``
partitions.  The result equals the plain window whenever the block is
monotone in the sort order, which holds for a block derived from the leading
timestamp of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .timefn import epoch_seconds


def blocked_running_sum(df: DataFrame, keys: list[str], block: Column, order: list,
                        value: Column, out: str, frame: str = "rows") -> DataFrame:
    """Adds ``out`` = running sum of ``value`` per ``keys`` in ``order``.

    ``frame`` is ``"rows"`` (each row its own prefix) or ``"range"`` (rows
    tied on the single ``order`` column share one total).
    """
    df = df.withColumn("_blk", block).withColumn("_v", value)
    totals = df.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_bt"))
    carry_w = (Window.partitionBy(*keys).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, "_blk",
                          F.coalesce(F.sum("_bt").over(carry_w), F.lit(0)).alias("_carry"))
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if frame == "range"
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = df.join(carry, [*keys, "_blk"], "inner")
    return (joined.withColumn(out, F.col("_carry") + F.sum("_v").over(w))
            .drop("_blk", "_carry", "_v"))


def blocked_last_before(df: DataFrame, keys: list[str], block: Column, order: list,
                        value: Column, out: str) -> DataFrame:
    """Adds ``out`` = the last non-null ``value`` strictly before each row.

    Per key the rows are cut into blocks (monotone in ``order``).  Inside a
    block a window over ``(key, block)`` looks back; the carry-in from
    earlier blocks comes from a small table of one row per block (its last
    non-null value), scanned by a window over the blocks of each key.
    """
    df = df.withColumn("_blk", block).withColumn("_v", value)
    okey = F.struct(*order)
    last = (df.where(F.col("_v").isNotNull()).groupBy(*keys, "_blk")
            .agg(F.max_by("_v", okey).alias("_bl")))
    carry_w = (Window.partitionBy(*keys).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Blocks without a non-null value still need the carry of the blocks before.
    blocks = df.select(*keys, "_blk").distinct()
    allb = blocks.join(last, [*keys, "_blk"], "left")
    carry = allb.select(*keys, "_blk", F.last("_bl", ignorenulls=True).over(carry_w)
                        .alias("_carry"))
    w = (Window.partitionBy(*keys, "_blk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    joined = df.join(carry, [*keys, "_blk"], "inner")
    return (joined.withColumn(out, F.coalesce(F.last("_v", ignorenulls=True).over(w),
                                              F.col("_carry")))
            .drop("_blk", "_carry", "_v"))


BLOCK_SECONDS = 3600


def time_block(col, seconds: int = BLOCK_SECONDS) -> Column:
    """A block number that grows with a ``timestamp_ntz``: whole hours since 1970.

    Computed from epoch seconds, so it is monotone in the timestamp
    whatever the session time zone; an hour keeps a busy resource's blocks
    small while the table of blocks stays tiny.
    """
    return F.floor(epoch_seconds(col) / seconds)
