"""Jobs for stock movements, reorders, calendar policy, audit and integrity.

These jobs return the operator's result without writing anything; the
``runs`` module holds the jobs that also write new table versions.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..operators import audit, change_points, changes, costs, ledger, policy, quality, reorders, shortages
from ..sources.store import Store


def post_usage(spark: SparkSession, store_dir: str) -> DataFrame:
    s = Store(spark, store_dir)
    return ledger.post_usage(s.usage_requests, s.resources)


def post_usage_unchecked(spark, store_dir):
    s = Store(spark, store_dir)
    return ledger.post_usage_unchecked(s.usage_requests, s.resources)


def post_usage_capped(spark, store_dir):
    s = Store(spark, store_dir)
    return ledger.post_usage_capped(s.usage_requests, s.resources)


def bulk_delivery(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return ledger.bulk_delivery(s.deliveries, s.resources, as_of)


def bulk_delivery_dated(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return ledger.bulk_delivery_dated(s.deliveries, s.resources, as_of)


def stock_ledger(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return ledger.stock_ledger(s.resources, s.usage_requests, s.deliveries, as_of)


def request_reorders(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return reorders.request_reorders(s.reorder_requests, s.resources, s.reorders, s.usage_log,
                                     as_of)


def request_reorders_unchecked(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return reorders.request_reorders_unchecked(s.reorder_requests, s.resources, s.usage_log,
                                               as_of)


def sweep_reorders(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return reorders.sweep_reorders(s.resources, s.suppliers, s.reorders, s.usage_log, as_of)


def apply_status_changes(spark, store_dir):
    s = Store(spark, store_dir)
    return reorders.apply_status_changes(s.status_changes, s.reorders)


def credit_deliveries(spark, store_dir):
    s = Store(spark, store_dir)
    return reorders.credit_deliveries(s.status_changes, s.reorders, s.resources)


def overwrite_status(spark, store_dir):
    s = Store(spark, store_dir)
    return reorders.overwrite_status(s.status_changes, s.reorders)


def threshold_crossings(spark, store_dir):
    return reorders.threshold_crossings(Store(spark, store_dir).row_changes)


def auto_reorder(spark, store_dir):
    s = Store(spark, store_dir)
    out = reorders.auto_reorder(s.row_changes, s.reorders, s.resources, s.usage_log)
    return out.select(*reorders.AUTO_REORDER_COLUMNS)


def flag_holidays(spark, store_dir):
    s = Store(spark, store_dir)
    return policy.flag_holidays(s.row_changes, s.holidays)


def flag_weekdays(spark, store_dir):
    return policy.flag_weekdays(Store(spark, store_dir).row_changes)


def classify_restriction(spark, store_dir):
    s = Store(spark, store_dir)
    return policy.classify_restriction(s.row_changes, s.holidays)


def gate_changes(spark, store_dir):
    s = Store(spark, store_dir)
    return policy.gate_changes(s.row_changes, s.holidays)


def violation_log(spark, store_dir):
    s = Store(spark, store_dir)
    return policy.violation_log(s.row_changes, s.holidays)


def holiday_calendar(spark, store_dir):
    return policy.holiday_calendar(Store(spark, store_dir).holidays)


def audit_resource_changes(spark, store_dir):
    s = Store(spark, store_dir)
    return audit.audit_resource_changes(s.row_changes, s.holidays)


def audit_denied_changes(spark, store_dir):
    s = Store(spark, store_dir)
    return audit.audit_denied_changes(s.row_changes, s.holidays)


def audit_usage_changes(spark, store_dir):
    return audit.audit_usage_changes(Store(spark, store_dir).row_changes)


def audit_reorder_changes(spark, store_dir):
    return audit.audit_reorder_changes(Store(spark, store_dir).row_changes)


def _auto_orders(s: Store) -> DataFrame:
    return reorders.auto_reorder(s.row_changes, s.reorders, s.resources, s.usage_log)


def audit_auto_reorders(spark, store_dir):
    s = Store(spark, store_dir)
    ch = policy.distinct_changes(s.row_changes)
    return audit.auto_reorder_audit_from(_auto_orders(s), ch)


def audit_trail(spark, store_dir):
    s = Store(spark, store_dir)
    judged = policy.judge_changes(policy.distinct_changes(s.row_changes), s.holidays)
    return audit.audit_trail_rows(judged, _auto_orders(s))


def audit_summary(spark, store_dir, as_of=None, days_back=7):
    return audit.audit_summary(Store(spark, store_dir).audit_log, as_of, days_back)


def audit_by_table(spark, store_dir, as_of=None, days_back=7):
    return audit.audit_by_table(Store(spark, store_dir).audit_log, as_of, days_back)


def audit_denied_detail(spark, store_dir, as_of=None, days_back=7):
    return audit.audit_denied_detail(Store(spark, store_dir).audit_log, as_of, days_back)


def audit_top_users(spark, store_dir, as_of=None, days_back=7):
    return audit.audit_top_users(Store(spark, store_dir).audit_log, as_of, days_back)


def recent_audit_entries(spark, store_dir):
    return audit.recent_audit_entries(Store(spark, store_dir).audit_log)


def recent_violations(spark, store_dir):
    return audit.recent_violations(Store(spark, store_dir).security_violations)


def append_rows(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return changes.append_rows(s.usage_log, s.usage_requests, as_of)


def apply_changes(spark, store_dir):
    s = Store(spark, store_dir)
    return changes.apply_changes(s.resources, s.row_changes)


def check_constraints(spark, store_dir):
    s = Store(spark, store_dir)
    return quality.check_constraints(s.suppliers, s.resources, s.usage_log, s.reorders)


def system_status(spark, store_dir, as_of=None):
    """One row: stored row counts of every table and the restriction at ``as_of``.

    The counts are unioned as (table, count) rows and folded into one row
    with a single global aggregate.
    """
    from ..functions.calendar import holiday_dates, restriction
    from ..functions.timefn import parse_ts, ts_lit
    s = Store(spark, store_dir)
    names = ["suppliers", "resources", "usage_log", "reorders", "holidays", "audit_log",
             "security_violations"]
    at = ts_lit(parse_ts(as_of))
    parts = [s.table(n).agg(F.count(F.lit(1)).alias("_v")).select(F.lit(n).alias("_t"), "_v")
             for n in names]
    parts.append(holiday_dates(s.holidays).where(F.col("_hday") == F.to_date(at))
                 .agg(F.count(F.lit(1)).alias("_v")).select(F.lit("_holiday").alias("_t"), "_v"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    row = u.agg(*[F.max(F.when(F.col("_t") == n, F.col("_v"))).alias(n)
                  for n in names + ["_holiday"]])
    out = row.withColumn("restriction", restriction(F.col("_holiday") > 0, at))
    return out.select(*[F.col(n).cast("bigint").alias(n) for n in names], "restriction",
                      F.col("restriction").isNotNull().alias("restriction_active"))


def stockout_risk_model(spark, store_dir, as_of=None, history_days=60, horizon_days=14):
    from ..operators import analytics
    s = Store(spark, store_dir)
    return analytics.stockout_risk_model(s.resources, s.usage_log, s.reorders, as_of,
                                         history_days, horizon_days)


def supplier_scorecard(spark, store_dir):
    from ..operators import analytics
    s = Store(spark, store_dir)
    return analytics.supplier_scorecard(s.suppliers, s.reorders, s.resources)


def replenishment_replay(spark, store_dir, as_of=None):
    from ..operators import replay
    s = Store(spark, store_dir)
    return replay.replenishment_replay(s.resources, s.reorders, s.usage_requests,
                                       s.status_changes, s.deliveries, as_of)


def department_consumption(spark, store_dir):
    from ..operators import reports
    return reports.department_consumption(Store(spark, store_dir).usage_log)


def overdue_orders(spark, store_dir, as_of=None):
    s = Store(spark, store_dir)
    return reorders.overdue_orders(s.reorders, s.resources, s.suppliers, as_of)


def reorder_point_advice(spark, store_dir, as_of=None):
    from ..operators import analytics
    s = Store(spark, store_dir)
    return analytics.reorder_point_advice(s.resources, s.usage_log, as_of)


def consumption_cost_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cost of consumption per month, category and department, for the finance department."""
    s = Store(spark, store_dir)
    return reports.consumption_cost(s.usage_log, s.resources)


def inventory_cost_classes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cost class, consumption cost, stock value and last use of every resource."""
    s = Store(spark, store_dir)
    return costs.inventory_cost_classes(s.resources, s.usage_log)


def price_variance_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Consumption cost per resource and month at the prices of the day against today's."""
    s = Store(spark, store_dir)
    return costs.price_variance(s.usage_log, s.resources, s.row_changes)


def consumption_change_points(spark: SparkSession, store_dir: str, first_day: str = "2025-09-01",
                              last_day: str = "2025-12-31") -> DataFrame:
    """Days on which each resource's consumption shifted to a new level."""
    s = Store(spark, store_dir)
    return change_points.change_points(s.resources, s.usage_log, date.fromisoformat(first_day), date.fromisoformat(last_day))


def reorder_policy_simulation(spark: SparkSession, store_dir: str, first_day: str = "2025-09-01", last_day: str = "2025-12-31",
                              factors: tuple = shortages.FACTORS) -> DataFrame:
    """Shortages and stock held that lower and higher reorder points would have meant, with the best one per resource."""
    s = Store(spark, store_dir)
    return shortages.simulate_reorder_points(s.resources, s.usage_log, date.fromisoformat(first_day), date.fromisoformat(last_day),
                                             tuple(Decimal(str(f)) for f in factors))


def purchase_cost_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Value of orders per month, supplier and status."""
    s = Store(spark, store_dir)
    return reports.purchase_cost(s.reorders, s.resources, s.suppliers)


def monthly_kpis(spark: SparkSession, store_dir: str) -> DataFrame:
    """Management's key figures per month."""
    s = Store(spark, store_dir)
    return reports.monthly_kpis(s.usage_log, s.resources, s.reorders, s.audit_log)


def explosives_usage_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily use of explosives, for safety officers."""
    s = Store(spark, store_dir)
    return reports.explosives_usage(s.usage_log, s.resources)


def failed_reorders(spark: SparkSession, store_dir: str, as_of=None) -> DataFrame:
    """Orders that could not be created because their quantity is too large to store."""
    s = Store(spark, store_dir)
    return reorders.failed_reorders(s.row_changes, s.reorder_requests, s.resources, s.suppliers, s.reorders, s.usage_log, as_of)
