"""Audit rows derived from the change feed, and the audit reports.

Every change yields exactly one audit row: denied and allowed resource
changes, usage-log changes and order-book changes each have their own
shape.  A change that triggers an automatic reorder yields a second row of
type ``AUTO_REORDER``.  JSON images are built with ``to_json`` over a named
struct, so they are always valid JSON, keep null fields and carry decimals
as numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio
from ..functions.timefn import days_before, dd_mon_hhmi, iso_seconds, parse_ts, ts_lit
from ..sources.schemas import AUDIT_COLUMNS
from .policy import ALLOWED, DENIED, distinct_changes, judge_changes

SUCCESS = "SUCCESS"
ERROR = "ERROR"
JSON_OPTS = {"ignoreNullFields": "false"}
AUTO_REORDER = "AUTO_REORDER"
AUTO_REORDER_ERROR = "AUTO_REORDER_ERROR"

# Audit ids are derived from (change_id, kind) in a range of their own: they
# are the same on every rerun and never meet ids already in the audit log.
AUDIT_ID_BASE = 1 << 62


def _json(image: str, fields: list[str]):
    return F.to_json(F.struct(*[F.col(f"{image}.{f}").alias(f) for f in fields]), JSON_OPTS)


def _base(df: DataFrame):
    return [F.col("change_id"), F.col("table_name"), F.col("operation_type"),
            F.col("change_ts").alias("operation_date"), F.col("user_name"),
            F.col("record_id").cast("string").alias("record_id")]


def _ctx():
    return [F.col("ip_address"), F.col("session_id"), F.col("machine_name")]


RES_UPDATE_KEYS = ["name", "stock_level", "threshold", "unit_price"]


def _none():
    return F.lit(None).cast("string")


def _t(c):
    return F.coalesce(c.cast("string"), F.lit(""))


def _usage_json(image: str):
    s = F.struct(F.col(f"{image}.res_id").alias("res_id"),
                 iso_seconds(f"{image}.date_used").alias("date_used"),
                 F.col(f"{image}.quantity_used").alias("quantity_used"),
                 F.col(f"{image}.department").alias("department"))
    return F.to_json(s, JSON_OPTS)


def _kinds():
    """Each audit kind as (condition, old_values, new_values, status, error_message)."""
    op = F.col("operation_type")
    table = F.col("table_name")
    denied = F.col("verdict") == DENIED
    rid = _t(F.col("record_id"))
    resource = (
        (table == "RESOURCES") & (F.col("verdict") == ALLOWED),
        F.when(op == "UPDATE", _json("before", RES_UPDATE_KEYS))
        .when(op == "DELETE", _json("before", ["name", "stock_level", "supplier_id"])),
        F.when(op == "INSERT", _json("after", ["name", "stock_level", "threshold"]))
        .when(op == "UPDATE", _json("after", RES_UPDATE_KEYS)),
        F.lit(SUCCESS), _none())
    denial = (
        denied,
        F.when(op == "UPDATE", _json("before", RES_UPDATE_KEYS))
        .when(op == "DELETE", _json("before", ["name", "stock_level", "threshold",
                                               "supplier_id"])),
        F.when(op == "UPDATE", _json("after", RES_UPDATE_KEYS)),
        F.lit(DENIED), F.concat(F.lit("Operation restricted: "), F.col("restriction")))
    usage = (
        table == "USAGE_LOG",
        F.when(op.isin("UPDATE", "DELETE"), _usage_json("before")),
        F.when(op.isin("INSERT", "UPDATE"), _usage_json("after")),
        F.lit(SUCCESS), _none())
    order = (
        table == "REORDERS", _none(), _none(), F.lit(SUCCESS),
        F.when(op == "INSERT", F.concat(F.lit("New reorder for resource ID "),
                                        _t(F.col("after.res_id")), F.lit(", quantity: "),
                                        _t(F.col("after.quantity").cast("decimal(10,2)"))))
        .when(op == "UPDATE", F.concat(F.lit("Reorder ID "), rid, F.lit(" status changed from "),
                                       _t(F.col("before.status")), F.lit(" to "),
                                       _t(F.col("after.status"))))
        .when(op == "DELETE", F.concat(F.lit("Reorder ID "), rid,
                                       F.lit(" deleted, was for resource ID "),
                                       _t(F.col("before.res_id")))))
    return {"resource": resource, "denied": denial, "usage": usage, "order": order}


def _rows(judged: DataFrame, names: list[str]) -> DataFrame:
    """Audit rows of the given kinds in one projection over the judged changes.

    The kinds are disjoint, so each change matches at most one; choosing the
    shape with ``when`` keeps the whole trail a single pass over the feed.
    """
    kinds = [_kinds()[n] for n in names]
    cond = kinds[0][0]
    for k in kinds[1:]:
        cond = cond | k[0]

    def pick(i):
        expr = None
        for k in kinds:
            expr = F.when(k[0], k[i]) if expr is None else expr.when(k[0], k[i])
        return expr

    df = judged.where(cond)
    return df.select(*_base(df), pick(1).alias("old_values"), pick(2).alias("new_values"),
                     pick(3).alias("status"), pick(4).alias("error_message"), *_ctx())


def resource_audit_from(judged: DataFrame) -> DataFrame:
    return _rows(judged, ["resource"])


def denied_audit_from(judged: DataFrame) -> DataFrame:
    return _rows(judged, ["denied"])


def usage_audit_from(changes: DataFrame) -> DataFrame:
    # usage-log changes are never denied, so no verdict is needed
    return _rows(changes.withColumn("verdict", F.lit(ALLOWED))
                 .withColumn("restriction", _none()), ["usage"])


def reorder_audit_from(changes: DataFrame) -> DataFrame:
    return _rows(changes.withColumn("verdict", F.lit(ALLOWED))
                 .withColumn("restriction", _none()), ["order"])


def auto_reorder_message(raised: Column, name: Column) -> Column:
    return F.when(raised, F.concat(F.lit("Automatic reorder triggered for "), _t(name))).otherwise(
        F.lit("Failed to create auto-reorder: quantity too large"))


def auto_reorder_audit_from(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Audit rows for automatic orders (with their crossing's change_id).

    An order without a quantity could not be raised: its row is an AUTO_REORDER_ERROR.
    """
    raised = F.col("quantity").isNotNull()
    ch = changes.select("change_id", "user_name", "ip_address", "session_id", "machine_name",
                        F.col("before.stock_level").alias("_old_stock"),
                        F.col("before.threshold").alias("_old_thr"),
                        F.col("after.stock_level").alias("_new_stock"),
                        F.col("after.name").alias("_name"))
    d = orders.select("change_id", "res_id", "quantity", "order_date").join(
        ch, "change_id", "inner")
    old = F.to_json(F.struct(F.col("_old_stock").alias("old_stock"),
                             F.col("_old_thr").alias("threshold")), JSON_OPTS)
    new = F.to_json(F.struct(F.col("_new_stock").alias("new_stock"),
                             F.col("quantity").alias("reorder_qty")), JSON_OPTS)
    return d.select(
        "change_id", F.lit("RESOURCES").alias("table_name"),
        F.when(raised, AUTO_REORDER).otherwise(AUTO_REORDER_ERROR).alias("operation_type"),
        F.col("order_date").alias("operation_date"), "user_name",
        F.col("res_id").cast("string").alias("record_id"),
        F.when(raised, old).alias("old_values"), F.when(raised, new).alias("new_values"),
        F.when(raised, SUCCESS).otherwise(ERROR).alias("status"),
        auto_reorder_message(raised, F.col("_name")).alias("error_message"),
        *_ctx())


def audit_resource_changes(row_changes, holidays):
    return resource_audit_from(judge_changes(distinct_changes(row_changes), holidays))


def audit_denied_changes(row_changes, holidays):
    return denied_audit_from(judge_changes(distinct_changes(row_changes), holidays))


def audit_usage_changes(row_changes):
    return usage_audit_from(distinct_changes(row_changes))


def audit_reorder_changes(row_changes):
    return reorder_audit_from(distinct_changes(row_changes))


def change_audit_rows(judged: DataFrame) -> DataFrame:
    """One audit row per judged change (the four per-change kinds), in one pass."""
    return _rows(judged, ["resource", "denied", "usage", "order"])


def audit_trail_rows(judged: DataFrame, auto_orders: DataFrame) -> DataFrame:
    return change_audit_rows(judged).unionByName(auto_reorder_audit_from(auto_orders, judged))


def with_audit_id(rows: DataFrame) -> DataFrame:
    kind = F.when(F.col("operation_type").isin(AUTO_REORDER, AUTO_REORDER_ERROR), F.lit(1)).otherwise(F.lit(0))
    return rows.withColumn("audit_id", F.lit(AUDIT_ID_BASE) + F.col("change_id") * 2 + kind)


# Reports over the audit log --------------------------------------------------

def audit_window(audit_log: DataFrame, as_of=None, days_back: float = 7) -> DataFrame:
    start = days_before(parse_ts(as_of), days_back)
    return audit_log.where(F.col("operation_date") >= ts_lit(start))


def audit_summary(audit_log: DataFrame, as_of=None, days_back: float = 7) -> DataFrame:
    w = audit_window(audit_log, as_of, days_back)
    st = F.col("status")
    agg = w.agg(F.count(F.lit(1)).alias("total"),
                F.sum(F.when(st == "SUCCESS", 1).otherwise(0)).alias("successful"),
                F.sum(F.when(st == "DENIED", 1).otherwise(0)).alias("denied"))
    total = F.col("total")
    # Exact: successful * 1000 / total rounded half away from zero, then / 10.
    rate = F.when(total > 0, round_ratio(F.col("successful") * 1000, total).cast("double") / 10)
    return agg.select(total.cast("bigint").alias("total"),
                      F.col("successful").cast("bigint").alias("successful"),
                      F.col("denied").cast("bigint").alias("denied"),
                      rate.alias("success_rate"))


def audit_by_table(audit_log: DataFrame, as_of=None, days_back: float = 7) -> DataFrame:
    w = audit_window(audit_log, as_of, days_back)
    keys = ["table_name", "operation_type", "status"]
    return (w.groupBy(*keys).agg(F.count(F.lit(1)).alias("operation_count"))
            .orderBy(*[F.col(k).asc_nulls_last() for k in keys]))


def audit_denied_detail(audit_log: DataFrame, as_of=None, days_back: float = 7,
                        n: int = 10, width: int = 50) -> DataFrame:
    w = audit_window(audit_log, as_of, days_back).where(F.col("status") == "DENIED")
    top = w.orderBy(F.desc("operation_date"), F.desc("audit_id")).limit(n)
    return top.select("audit_id", dd_mon_hhmi("operation_date").alias("op_time"),
                      "user_name", "operation_type", "table_name",
                      F.substring("error_message", 1, width).alias("message"))


def audit_top_users(audit_log: DataFrame, as_of=None, days_back: float = 7,
                    n: int = 5) -> DataFrame:
    w = audit_window(audit_log, as_of, days_back)
    return (w.groupBy("user_name").agg(F.count(F.lit(1)).alias("operation_count"))
            .orderBy(F.desc("operation_count"), F.col("user_name").asc_nulls_last()).limit(n))


def audit_report(audit_log: DataFrame, as_of=None, days_back: float = 7) -> DataFrame:
    """Summary, counts by table, latest denials and busiest users as one table.

    ``section`` names the part a row belongs to; columns of other parts are null.
    """
    parts = {"SUMMARY": audit_summary, "BY_TABLE": audit_by_table,
             "DENIED": audit_denied_detail, "TOP_USERS": audit_top_users}
    rows = [part(audit_log, as_of, days_back).select(F.lit(name).alias("section"), "*")
            for name, part in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def recent_audit_entries(audit_log: DataFrame, n: int = 5) -> DataFrame:
    return (audit_log.orderBy(F.desc("audit_id")).limit(n)
            .select("audit_id", "table_name", "operation_type", "status",
                    dd_mon_hhmi("operation_date").alias("op_time")))


def recent_violations(security_violations: DataFrame, n: int = 3) -> DataFrame:
    return (security_violations.orderBy(F.desc("violation_id")).limit(n)
            .select("violation_id", "restriction_type",
                    dd_mon_hhmi("violation_date").alias("violation_time")))


AUDIT_OUT_COLUMNS = AUDIT_COLUMNS


# Equivalent SQL (DuckDB) for as_of 2026-01-01 00:00:00 and a 7-day window.

_AUDIT_WINDOW = """
WITH w AS (SELECT * FROM audit_log WHERE operation_date >= TIMESTAMP '2025-12-25 00:00:00')
"""

AUDIT_DENIED_DETAIL_SQL = _AUDIT_WINDOW + """
SELECT audit_id, upper(strftime(operation_date, '%d-%b %H:%M')) AS op_time, user_name,
       operation_type, table_name, substr(error_message, 1, 50) AS message
FROM w WHERE status = 'DENIED' ORDER BY operation_date DESC, audit_id DESC LIMIT 10
"""

AUDIT_TOP_USERS_SQL = _AUDIT_WINDOW + """
SELECT user_name, count(*) AS operation_count FROM w GROUP BY user_name
ORDER BY operation_count DESC, user_name LIMIT 5
"""

RECENT_AUDIT_ENTRIES_SQL = """
SELECT audit_id, table_name, operation_type, status,
       upper(strftime(operation_date, '%d-%b %H:%M')) AS op_time
FROM audit_log ORDER BY audit_id DESC LIMIT 5
"""

RECENT_VIOLATIONS_SQL = """
SELECT violation_id, restriction_type, upper(strftime(violation_date, '%d-%b %H:%M')) AS violation_time
FROM security_violations ORDER BY violation_id DESC LIMIT 3
"""

AUDIT_REORDER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM row_changes WHERE table_name = 'REORDERS')
SELECT change_id, table_name, operation_type, change_ts AS operation_date, user_name,
       CAST(record_id AS VARCHAR) AS record_id, CAST(NULL AS VARCHAR) AS old_values,
       CAST(NULL AS VARCHAR) AS new_values, 'SUCCESS' AS status,
       CASE operation_type
         WHEN 'INSERT' THEN 'New reorder for resource ID ' || coalesce(CAST(after.res_id AS VARCHAR), '')
                            || ', quantity: ' || coalesce(CAST(after.quantity AS VARCHAR), '')
         WHEN 'UPDATE' THEN 'Reorder ID ' || CAST(record_id AS VARCHAR) || ' status changed from '
                            || coalesce(before.status, '') || ' to ' || coalesce(after.status, '')
         WHEN 'DELETE' THEN 'Reorder ID ' || CAST(record_id AS VARCHAR)
                            || ' deleted, was for resource ID ' || coalesce(CAST(before.res_id AS VARCHAR), '')
       END AS error_message,
       ip_address, session_id, machine_name
FROM c
"""
