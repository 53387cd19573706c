"""Calendar policy over the row change feed.

Each change is judged by its own timestamp, never by when it is processed,
so the batch job and the stream job give every change the same verdict.
Only changes to ``RESOURCES`` can be denied.  The holiday calendar is a
broadcast dimension (its size is checked before broadcasting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import HOLIDAY, WEEKDAY, is_weekday, with_holiday_flag, with_restriction

ALLOWED = "ALLOWED"
DENIED = "DENIED"

# Denial codes by operation: (weekday, holiday).
ERROR_CODES = {
    "INSERT": (-20901, -20902),
    "UPDATE": (-20903, -20904),
    "DELETE": (-20905, -20906),
}

# Violation ids are derived from the change id in a range of their own, so a
# rerun gives the same ids and they never meet ids already in the log.
VIOLATION_ID_BASE = 1 << 62


def distinct_changes(row_changes: DataFrame) -> DataFrame:
    return row_changes.dropDuplicates(["change_id"])


def flag_holidays(row_changes: DataFrame, holidays: DataFrame) -> DataFrame:
    ch = distinct_changes(row_changes.select("change_id", "change_ts"))
    return with_holiday_flag(ch, "change_ts", holidays).select(
        "change_id", "change_ts", "is_holiday")


def flag_weekdays(row_changes: DataFrame) -> DataFrame:
    ch = distinct_changes(row_changes.select("change_id", "change_ts"))
    return ch.select("change_id", "change_ts", is_weekday(F.col("change_ts")).alias("is_weekday"))


def classify_restriction(row_changes: DataFrame, holidays: DataFrame) -> DataFrame:
    ch = distinct_changes(row_changes.select("change_id", "change_ts"))
    return with_restriction(ch, "change_ts", holidays).select(
        "change_id", "change_ts", "restriction")


def _error_code():
    expr = None
    for op, (wk, hol) in ERROR_CODES.items():
        code = F.when(F.col("restriction") == WEEKDAY, F.lit(wk)).when(
            F.col("restriction") == HOLIDAY, F.lit(hol))
        cond = F.col("operation_type") == op
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return expr


def judge_changes(changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """All columns of the (already distinct) changes plus restriction, verdict, error_code."""
    df = with_restriction(changes, "change_ts", holidays)
    denied = (F.col("table_name") == "RESOURCES") & F.col("restriction").isNotNull()
    return (df.withColumn("verdict", F.when(denied, F.lit(DENIED)).otherwise(F.lit(ALLOWED)))
            .withColumn("error_code", F.when(denied, _error_code()).cast("int")))


GATE_COLUMNS = ["change_id", "table_name", "operation_type", "change_ts", "restriction",
                "verdict", "error_code"]


def gate_changes(row_changes: DataFrame, holidays: DataFrame) -> DataFrame:
    return judge_changes(distinct_changes(row_changes), holidays).select(*GATE_COLUMNS)


def _t(c):
    return F.coalesce(c.cast("string"), F.lit(""))


def violations_from(judged: DataFrame) -> DataFrame:
    """Security violation rows for the denied changes of a judged feed."""
    d = judged.where(F.col("verdict") == DENIED)
    op = F.col("operation_type")
    rid = _t(F.col("record_id"))
    details = (F.when(op == "INSERT", F.concat(F.lit("Attempted to insert resource: "),
                                               _t(F.col("after.name")),
                                               F.lit(" (ID would be: "), rid, F.lit(")")))
               .when(op == "UPDATE", F.concat(F.lit("Attempted to update resource ID: "), rid,
                                              F.lit(" from "), _t(F.col("before.name")),
                                              F.lit(" to "), _t(F.col("after.name"))))
               .when(op == "DELETE", F.concat(F.lit("Attempted to delete resource ID: "), rid,
                                              F.lit(" ("), _t(F.col("before.name")),
                                              F.lit(")"))))
    return d.select(
        "change_id",
        (F.lit(VIOLATION_ID_BASE) + F.col("change_id")).alias("violation_id"),
        F.col("change_ts").alias("violation_date"),
        "user_name",
        F.col("operation_type").alias("attempted_operation"),
        F.lit("RESOURCES").alias("attempted_table"),
        F.col("restriction").alias("restriction_type"),
        details.alias("violation_details"),
        "ip_address",
        F.concat_ws(" ", F.concat(F.lit("session="), _t(F.col("session_id"))),
                    F.concat(F.lit("machine="), _t(F.col("machine_name"))))
        .alias("session_info"),
    )


def violation_log(row_changes: DataFrame, holidays: DataFrame) -> DataFrame:
    return violations_from(judge_changes(distinct_changes(row_changes), holidays))


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    return holidays.select("holiday_id", "holiday_date", "holiday_name", "is_recurring") \
        .orderBy("holiday_date", "holiday_id")


# Equivalent SQL (DuckDB); isodow is 1 for Monday and 7 for Sunday.

_JUDGED = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM row_changes),
j AS (SELECT c.*,
        CASE WHEN EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = CAST(c.change_ts AS DATE))
               THEN 'HOLIDAY_RESTRICTION'
             WHEN isodow(c.change_ts) <= 5 THEN 'WEEKDAY_RESTRICTION' END AS restriction
      FROM c)
"""

FLAG_HOLIDAYS_SQL = _JUDGED + """
SELECT change_id, change_ts, coalesce(restriction = 'HOLIDAY_RESTRICTION', false) AS is_holiday FROM j
"""

FLAG_WEEKDAYS_SQL = _JUDGED + """
SELECT change_id, change_ts, isodow(change_ts) <= 5 AS is_weekday FROM j
"""

CLASSIFY_RESTRICTION_SQL = _JUDGED + """
SELECT change_id, change_ts, restriction FROM j
"""

GATE_CHANGES_SQL = _JUDGED + """
SELECT change_id, table_name, operation_type, change_ts, restriction,
       CASE WHEN table_name = 'RESOURCES' AND restriction IS NOT NULL THEN 'DENIED' ELSE 'ALLOWED' END
         AS verdict,
       CAST(CASE WHEN table_name = 'RESOURCES' AND restriction IS NOT NULL THEN
         CASE operation_type
           WHEN 'INSERT' THEN CASE restriction WHEN 'WEEKDAY_RESTRICTION' THEN -20901 ELSE -20902 END
           WHEN 'UPDATE' THEN CASE restriction WHEN 'WEEKDAY_RESTRICTION' THEN -20903 ELSE -20904 END
           WHEN 'DELETE' THEN CASE restriction WHEN 'WEEKDAY_RESTRICTION' THEN -20905 ELSE -20906 END
         END END AS INTEGER) AS error_code
FROM j
"""

HOLIDAY_CALENDAR_SQL = """
SELECT holiday_id, holiday_date, holiday_name, is_recurring FROM holidays
ORDER BY holiday_date, holiday_id
"""

VIOLATION_LOG_SQL = _JUDGED + """
SELECT change_id, 4611686018427387904 + change_id AS violation_id, change_ts AS violation_date,
       user_name, operation_type AS attempted_operation, 'RESOURCES' AS attempted_table,
       restriction AS restriction_type,
       CASE operation_type
         WHEN 'INSERT' THEN 'Attempted to insert resource: ' || coalesce(after.name, '')
                            || ' (ID would be: ' || CAST(record_id AS VARCHAR) || ')'
         WHEN 'UPDATE' THEN 'Attempted to update resource ID: ' || CAST(record_id AS VARCHAR)
                            || ' from ' || coalesce(before.name, '') || ' to ' || coalesce(after.name, '')
         WHEN 'DELETE' THEN 'Attempted to delete resource ID: ' || CAST(record_id AS VARCHAR)
                            || ' (' || coalesce(before.name, '') || ')' END AS violation_details,
       ip_address,
       'session=' || coalesce(session_id, '') || ' machine=' || coalesce(machine_name, '') AS session_info
FROM j WHERE table_name = 'RESOURCES' AND restriction IS NOT NULL
"""

SYSTEM_STATUS_SQL = """
WITH x AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM holidays WHERE holiday_date = DATE '2026-01-01')
                         THEN 'HOLIDAY_RESTRICTION'
                       WHEN isodow(TIMESTAMP '2026-01-01 00:00:00') <= 5 THEN 'WEEKDAY_RESTRICTION'
                  END AS restriction)
SELECT (SELECT count(*) FROM suppliers) AS suppliers, (SELECT count(*) FROM resources) AS resources,
       (SELECT count(*) FROM usage_log) AS usage_log, (SELECT count(*) FROM reorders) AS reorders,
       (SELECT count(*) FROM holidays) AS holidays, (SELECT count(*) FROM audit_log) AS audit_log,
       (SELECT count(*) FROM security_violations) AS security_violations,
       restriction, restriction IS NOT NULL AS restriction_active
FROM x
"""
