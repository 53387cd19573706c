"""Read-path jobs: each reads a store directory and returns a DataFrame.

Every job takes ``(spark, store_dir)`` plus keyword parameters with the
store's defaults, loads only the tables it needs with their declared
schemas, and returns the operator's lazy result.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast, reports, stock, windows
from ..sources.store import Store, read_table


def load_table(spark: SparkSession, store_dir: str, table: str = "usage_log") -> DataFrame:
    """Typed scan of one store table, every stored row, values unchanged."""
    return read_table(spark, store_dir, table)


def usage_rate(spark, store_dir, as_of=None, days=30):
    s = Store(spark, store_dir)
    return forecast.usage_rate(s.resources, s.usage_log, as_of, days)


def days_until_stockout(spark, store_dir, as_of=None, days=30):
    s = Store(spark, store_dir)
    return forecast.days_until_stockout(s.resources, s.usage_log, as_of, days)


def reorder_quantity(spark, store_dir, as_of=None, days=30):
    s = Store(spark, store_dir)
    return forecast.reorder_quantity(s.resources, s.usage_log, as_of, days)


def validate_stock(spark, store_dir):
    s = Store(spark, store_dir)
    return forecast.validate_stock(s.usage_requests, s.resources)


def consumption_trend(spark, store_dir, as_of=None, days=30):
    s = Store(spark, store_dir)
    return forecast.consumption_trend(s.resources, s.usage_log, as_of, days)


def resource_forecast(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return forecast.resource_forecast(s.resources, s.usage_log, as_of)


def low_stock_report(spark, store_dir, as_of=None, pct=80):
    s = Store(spark, store_dir)
    return reports.low_stock_report(s.resources, s.suppliers, s.usage_log, as_of, pct)


def low_stock_brief(spark, store_dir, pct=80):
    return reports.low_stock_brief(Store(spark, store_dir).resources, pct)


def trailing_month_consumption(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return reports.trailing_month_consumption(s.usage_log, s.resources, as_of)


def monthly_report(spark, store_dir, as_of=None, month=None, year=None):
    s = Store(spark, store_dir)
    return reports.monthly_report(s.usage_log, s.resources, as_of, month, year)


def running_total(spark, store_dir, as_of=None):
    return windows.running_total(Store(spark, store_dir).usage_log, as_of)


def moving_avg(spark, store_dir, as_of=None):
    return windows.moving_avg(Store(spark, store_dir).usage_log, as_of)


def daily_rank(spark, store_dir, as_of=None):
    return windows.daily_rank(Store(spark, store_dir).usage_log, as_of)


def stock_status(spark, store_dir):
    s = Store(spark, store_dir)
    return stock.stock_status(s.resources, s.suppliers)


def reorder_watchlist(spark, store_dir):
    return stock.reorder_watchlist(Store(spark, store_dir).resources)


def reorder_listing(spark, store_dir):
    s = Store(spark, store_dir)
    return stock.reorder_listing(s.reorders, s.resources)


def latest_usage(spark, store_dir, n=10):
    return stock.latest_usage(Store(spark, store_dir).usage_log, n)


def _tables(spark, store_dir, names):
    s = Store(spark, store_dir)
    return {n: s.table(n) for n in names}


def table_counts(spark, store_dir):
    return stock.table_counts(_tables(spark, store_dir, [n for n, _ in stock.TABLE_LABELS]))


def count_summary(spark, store_dir):
    return stock.count_summary(_tables(spark, store_dir, [n for n, _ in stock.CORE_LABELS]))


def stock_headroom(spark, store_dir):
    return stock.stock_headroom(Store(spark, store_dir).resources)
