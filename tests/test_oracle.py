"""Each query with equivalent SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from stockwright.operators import (audit, changes, forecast, ingest, ledger, policy, quality,
                                   reorders, reports, windows)
from stockwright.plans import operations, read_path, runs

from .helpers import diff, duckdb_rows, rows_of, same_rows

CASES = {
    "usage_rate": (read_path.usage_rate, forecast.USAGE_RATE_SQL),
    "days_until_stockout": (read_path.days_until_stockout, forecast.DAYS_UNTIL_STOCKOUT_SQL),
    "reorder_quantity": (read_path.reorder_quantity, forecast.REORDER_QUANTITY_SQL),
    "validate_stock": (read_path.validate_stock, forecast.VALIDATE_STOCK_SQL),
    "consumption_trend": (read_path.consumption_trend, forecast.CONSUMPTION_TREND_SQL),
    "low_stock_brief": (read_path.low_stock_brief, reports.LOW_STOCK_BRIEF_SQL),
    "trailing_month_consumption": (read_path.trailing_month_consumption,
                                   reports.TRAILING_MONTH_CONSUMPTION_SQL),
    "monthly_report": (read_path.monthly_report, reports.MONTHLY_REPORT_SQL),
    "running_total": (read_path.running_total, windows.RUNNING_TOTAL_SQL),
    "moving_avg": (read_path.moving_avg, windows.MOVING_AVG_SQL),
    "daily_rank": (read_path.daily_rank, windows.DAILY_RANK_SQL),
    "flag_holidays": (operations.flag_holidays, policy.FLAG_HOLIDAYS_SQL),
    "flag_weekdays": (operations.flag_weekdays, policy.FLAG_WEEKDAYS_SQL),
    "classify_restriction": (operations.classify_restriction, policy.CLASSIFY_RESTRICTION_SQL),
    "gate_changes": (operations.gate_changes, policy.GATE_CHANGES_SQL),
    "holiday_calendar": (operations.holiday_calendar, policy.HOLIDAY_CALENDAR_SQL),
    "audit_denied_detail": (operations.audit_denied_detail, audit.AUDIT_DENIED_DETAIL_SQL),
    "audit_top_users": (operations.audit_top_users, audit.AUDIT_TOP_USERS_SQL),
    "recent_audit_entries": (operations.recent_audit_entries, audit.RECENT_AUDIT_ENTRIES_SQL),
    "recent_violations": (operations.recent_violations, audit.RECENT_VIOLATIONS_SQL),
    "overwrite_status": (operations.overwrite_status, reorders.OVERWRITE_STATUS_SQL),
    "threshold_crossings": (operations.threshold_crossings, reorders.THRESHOLD_CROSSINGS_SQL),
    "sweep_reorders": (operations.sweep_reorders, reorders.SWEEP_REORDERS_SQL),
    "post_usage_unchecked": (operations.post_usage_unchecked, ledger.POST_USAGE_UNCHECKED_SQL),
    "bulk_delivery_dated": (operations.bulk_delivery_dated, ledger.BULK_DELIVERY_DATED_SQL),
    "bulk_delivery": (operations.bulk_delivery, ledger.BULK_DELIVERY_SQL),
    "append_rows": (operations.append_rows, changes.APPEND_ROWS_SQL),
    "apply_changes": (operations.apply_changes, changes.APPLY_CHANGES_SQL),
    "check_constraints": (operations.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "data_quality_run": (runs.data_quality_run, quality.DATA_QUALITY_SUMMARY_SQL),
    "low_stock_report": (read_path.low_stock_report, forecast.LOW_STOCK_REPORT_SQL),
    "resource_forecast": (read_path.resource_forecast, forecast.RESOURCE_FORECAST_SQL),
    "request_reorders_unchecked": (operations.request_reorders_unchecked,
                                   forecast.REQUEST_REORDERS_UNCHECKED_SQL),
    "request_reorders": (operations.request_reorders, reorders.REQUEST_REORDERS_SQL),
    "apply_status_changes": (operations.apply_status_changes, reorders.APPLY_STATUS_CHANGES_SQL),
    "order_status_run": (runs.order_status_run, reorders.ORDER_STATUS_OUTCOMES_SQL),
    "credit_deliveries": (operations.credit_deliveries, reorders.CREDIT_DELIVERIES_SQL),
    "auto_reorder": (operations.auto_reorder, reorders.AUTO_REORDER_SQL),
    "post_usage_capped": (operations.post_usage_capped, ledger.POST_USAGE_CAPPED_SQL),
    "stock_ledger": (operations.stock_ledger, ledger.STOCK_LEDGER_SQL),
    "usage_log_ingest": (runs.usage_log_ingest, ingest.USAGE_LOG_INGEST_SQL),
    "violation_log": (operations.violation_log, policy.VIOLATION_LOG_SQL),
    "system_status": (operations.system_status, policy.SYSTEM_STATUS_SQL),
    "audit_reorder_changes": (operations.audit_reorder_changes, audit.AUDIT_REORDER_CHANGES_SQL),
    "resource_snapshot_merge": (runs.resource_snapshot_merge, changes.RESOURCE_SNAPSHOT_MERGE_SQL),
    "load_table": (read_path.load_table, "SELECT * FROM usage_log"),
    "department_consumption": (operations.department_consumption,
                               reports.DEPARTMENT_CONSUMPTION_SQL),
    "overdue_orders": (operations.overdue_orders, reorders.OVERDUE_ORDERS_SQL),
}

ORDERED = {"stock_status", "reorder_watchlist", "reorder_listing", "latest_usage",
           "table_counts", "stock_headroom", "low_stock_brief", "trailing_month_consumption",
           "holiday_calendar", "audit_by_table", "audit_denied_detail", "audit_top_users",
           "recent_audit_entries", "recent_violations", "sweep_reorders",
           "department_consumption", "overdue_orders"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, store, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, store))
    want = duckdb_rows(store, sql)
    assert same_rows(got, want), (name, diff(got, want))
    if name in ORDERED:
        assert got == want, f"{name}: rows match but the order differs"


WRITES = {"data_quality_run", "order_status_run", "usage_log_ingest", "resource_snapshot_merge"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql_on_odd_rows(spark, data_root, scratch, name):
    import os
    odd = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    df = job(spark, odd, out_dir=scratch) if name in WRITES else job(spark, odd)
    got, want = rows_of(df), duckdb_rows(odd, sql)
    assert same_rows(got, want), (name, diff(got, want))


@pytest.mark.parametrize("name", ["running_total", "daily_rank", "gate_changes", "stock_ledger",
                                  "audit_denied_detail", "auto_reorder", "monthly_report"])
def test_results_do_not_depend_on_the_session_time_zone(spark, store, name):
    job, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(job(spark, store))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert same_rows(got, duckdb_rows(store, sql)), name
