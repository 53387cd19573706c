"""SQL access: a store's tables and derived results as temporary views.

``register_store`` names every table of the store as a temporary view and
adds views for the main derived results, so SQL users can write
``SELECT * FROM low_stock_report WHERE action IS NOT NULL``.  The views
are lazy plans over the store; nothing is computed at registration.
Pure formulas are registered as SQL functions (they stay JVM-side and
inside whole-stage code generation).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.schemas import SCHEMAS
from ..sources.store import read_table
from . import operations, read_path

DERIVED = {
    "usage_rate": read_path.usage_rate,
    "days_until_stockout": read_path.days_until_stockout,
    "reorder_quantity": read_path.reorder_quantity,
    "consumption_trend": read_path.consumption_trend,
    "resource_forecast": read_path.resource_forecast,
    "low_stock_report": read_path.low_stock_report,
    "stock_status": read_path.stock_status,
    "trailing_month_consumption": read_path.trailing_month_consumption,
    "gate_changes": operations.gate_changes,
    "audit_trail": operations.audit_trail,
    "check_constraints": operations.check_constraints,
}

TIMED = {"usage_rate", "days_until_stockout", "reorder_quantity", "consumption_trend",
         "resource_forecast", "low_stock_report", "trailing_month_consumption"}

FUNCTIONS = [
    # Stock against threshold: below it, under one and a half times it, or fine.
    """CREATE OR REPLACE TEMPORARY FUNCTION stock_status_label(stock DECIMAL(10,2),
       threshold DECIMAL(10,2)) RETURNS STRING RETURN
       CASE WHEN stock < threshold THEN 'BELOW THRESHOLD'
            WHEN stock < 1.5 * threshold THEN 'LOW' ELSE 'OK' END""",
    # Whole units for 30 days of cover plus 7 of lead time at the usage rate
    # total / n, at least twice the threshold, rounded half away from zero.
    """CREATE OR REPLACE TEMPORARY FUNCTION reorder_units(total DECIMAL(20,2), n BIGINT,
       threshold DECIMAL(10,2)) RETURNS BIGINT RETURN
       CASE WHEN coalesce(n, 0) > 0
            THEN CAST(div(2 * greatest(CAST(37 * total * 100 AS DECIMAL(38,0)),
                                       CAST(2 * threshold * 100 * n AS DECIMAL(38,0)))
                          + 100 * n, 200 * n) AS BIGINT)
            ELSE CAST(div(2 * greatest(0, CAST(2 * threshold * 100 AS DECIMAL(38,0))) + 100, 200)
                      AS BIGINT) END""",
    # Calendar restriction of a timestamp, given whether its date is a holiday.
    """CREATE OR REPLACE TEMPORARY FUNCTION restriction_at(ts TIMESTAMP_NTZ, is_holiday BOOLEAN)
       RETURNS STRING RETURN
       CASE WHEN is_holiday THEN 'HOLIDAY_RESTRICTION'
            WHEN dayofweek(ts) BETWEEN 2 AND 6 THEN 'WEEKDAY_RESTRICTION' END""",
]


def register_functions(spark: SparkSession) -> None:
    for stmt in FUNCTIONS:
        spark.sql(stmt)


def register_store(spark: SparkSession, store_dir: str, as_of=None) -> list[str]:
    """Register the store's tables, derived views and SQL functions; returns view names."""
    names = []
    for t in SCHEMAS:
        read_table(spark, store_dir, t).createOrReplaceTempView(t)
        names.append(t)
    for name, job in DERIVED.items():
        df = job(spark, store_dir, as_of=as_of) if name in TIMED else job(spark, store_dir)
        df.createOrReplaceTempView(name)
        names.append(name)
    register_functions(spark)
    return names
