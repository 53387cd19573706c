"""Usage-log ingest rules, shared by the batch and the streaming ingest.

A row is rejected as ``UNKNOWN_RESOURCE`` when its res_id is not in the
resources snapshot, else as ``INVALID_QUANTITY`` when its quantity is not
positive.  Text columns are kept byte for byte; ``usage_day`` (the calendar
date of ``date_used``) is the partition column of the ingested table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .changes import USAGE_COLUMNS

UNKNOWN_RESOURCE = "UNKNOWN_RESOURCE"
INVALID_QUANTITY = "INVALID_QUANTITY"


def judge_usage_rows(rows: DataFrame, resources: DataFrame) -> DataFrame:
    """Usage rows plus ``usage_day`` and ``reason`` (null for a good row)."""
    known = resources.select("res_id", F.lit(True).alias("_known"))
    df = rows.select(*USAGE_COLUMNS).join(known, "res_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_RESOURCE))
              .when(F.coalesce(F.col("quantity_used") <= 0, F.lit(False)), F.lit(INVALID_QUANTITY)))
    return df.select(*USAGE_COLUMNS, F.to_date("date_used").alias("usage_day"),
                     reason.alias("reason"))


def ingest_usage(usage_log: DataFrame, resources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with usage_day, quarantined rows with reason), once per log_id."""
    judged = judge_usage_rows(usage_log.dropDuplicates(["log_id"]), resources)
    good = judged.where(F.col("reason").isNull()).select(*USAGE_COLUMNS, "usage_day")
    bad = judged.where(F.col("reason").isNotNull()).select(*USAGE_COLUMNS, "usage_day", "reason")
    return good, bad


# Equivalent SQL (DuckDB): the rows the ingest keeps.
USAGE_LOG_INGEST_SQL = """
SELECT u.*, CAST(u.date_used AS DATE) AS usage_day
FROM (SELECT DISTINCT ON (log_id) * FROM usage_log) u
WHERE u.res_id IN (SELECT res_id FROM resources) AND NOT coalesce(u.quantity_used <= 0, false)
"""
