"""Days on which a resource's consumption moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .demand import is_real
from .usage_stats import distinct_usage

#: Fewest days between two changes.
SHORTEST = 7
#: What a change must save, in units of the series' variance times the logarithm of its length.
PENALTY = 3.0
CHANGES = "res_id bigint, change_days array<date>, levels array<double>, cost double"


def segment(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> tuple[list[list[int]], np.ndarray]:
    """The cheapest cuts of each row of ``values`` into segments, and their cost.

    A segment costs the squared differences from its mean, a cut ``penalty * ln(n) * variance``.
    Works on all rows at once: the best cuts up to each day build on those of earlier days.
    """
    rows, n = values.shape
    centred = values - values.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate((np.zeros((rows, 1)), np.cumsum(x, axis=1)), axis=1) for x in (centred, centred ** 2))
    variance = squares[:, -1] / n
    price = np.where(variance > 1e-12, penalty * np.log(n) * variance, np.inf)[:, None]
    best, back = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), int)
    best[:, 0] = 0
    for end in range(min(shortest, n), n + 1):
        if 0 < n - end < shortest:
            continue
        begins = np.array([0, *range(shortest, end - shortest + 1)])
        spread = squares[:, [end]] - squares[:, begins] - (sums[:, [end]] - sums[:, begins]) ** 2 / (end - begins)
        cost = best[:, begins] + spread + np.where(begins > 0, price, 0)
        pick = np.argmin(cost, axis=1)
        best[:, end], back[:, end] = cost[np.arange(rows), pick], begins[pick]
    cuts = []
    for r in range(rows):
        at, found = int(back[r, n]), []
        while at:
            found.append(at)
            at = int(back[r, at])
        cuts.append(found[::-1])
    return cuts, best[:, n]


def change_points(resources: DataFrame, usage_log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Change days of every used resource, the mean use a day between them, and the cost of these segments.

    The series is the logarithm of one plus the quantity used each day, so that a shift counts by
    its ratio.  Fewer than 14 days have no change.  Daily totals are aggregated before a
    resource's days meet in one row, which has at most one entry a day.
    """
    n = (last_day - first_day).days + 1
    usage = distinct_usage(usage_log.select("log_id", "res_id", "date_used", "quantity_used").where(is_real()))
    day = F.to_date("date_used")
    daily = (usage.where(day.between(F.lit(first_day), F.lit(last_day))).groupBy("res_id", F.datediff(day, F.lit(first_day)).alias("day"))
             .agg(F.sum("quantity_used").cast("double").alias("used")))
    series = (daily.groupBy("res_id").agg(F.collect_list("day").alias("days"), F.collect_list("used").alias("used"))
              .join(resources.select("res_id"), "res_id", "left_semi"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 500):
                batch = whole.slice(lo, 500)
                used, lists = np.zeros((len(batch), n)), batch.column("days")
                row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
                used[row, lists.flatten().to_numpy()] = batch.column("used").flatten().to_numpy()
                cuts, costs = segment(np.log1p(used))
                levels = [[float(s.mean()) for s in np.split(used[r], c)] for r, c in enumerate(cuts)]
                days = [[first_day + timedelta(days=c) for c in row_cuts] for row_cuts in cuts]
                yield pa.record_batch({"res_id": batch.column("res_id"), "change_days": pa.array(days, pa.list_(pa.date32())),
                                       "levels": pa.array(levels, pa.list_(pa.float64())), "cost": pa.array(costs)})

    return series.mapInArrow(cut, CHANGES)
