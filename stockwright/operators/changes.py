"""Keyed changes to tables: appending rows and merging a change feed.

Plain Parquet has no in-place update, so a merge produces a new snapshot:
the last change per key is chosen with a ``max_by`` aggregate (combined
map-side, safe for hot keys), full-outer joined to the old snapshot, and
deleted keys are dropped.  Applying the same changes twice gives the same
snapshot, because only the last change per key matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import parse_ts, ts_lit
from .policy import DENIED, distinct_changes, judge_changes

USAGE_COLUMNS = ["log_id", "res_id", "date_used", "quantity_used", "department",
                 "operator_id", "equipment_used", "notes"]
RESOURCE_COLUMNS = ["res_id", "name", "stock_level", "threshold", "supplier_id",
                    "unit_of_measure", "category", "unit_price", "last_updated"]
IMAGE_FIELDS = ["name", "stock_level", "threshold", "supplier_id", "unit_price"]


def requests_as_usage(usage_requests: DataFrame, as_of=None) -> DataFrame:
    """Usage requests shaped as usage-log rows, once per request id; no validation."""
    req = usage_requests.dropDuplicates(["request_id"])
    return req.select(
        F.col("request_id").alias("log_id"), "res_id",
        F.coalesce(F.col("requested_at"), ts_lit(parse_ts(as_of))).alias("date_used"),
        "quantity_used", "department", "operator_id", "equipment_used", "notes")


def append_rows(usage_log: DataFrame, usage_requests: DataFrame, as_of=None) -> DataFrame:
    """The usage log as stored followed by the requests as new rows."""
    return usage_log.select(*USAGE_COLUMNS).unionByName(requests_as_usage(usage_requests, as_of))


def merge_resource_changes(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply distinct RESOURCES changes keyed by record_id; the last one decides."""
    ch = changes.where(F.col("table_name") == "RESOURCES")
    key = F.struct("change_ts", "change_id")
    last = ch.groupBy(F.col("record_id").alias("res_id")).agg(
        F.max_by(F.struct("operation_type", "change_ts", "after"), key).alias("_l"))
    snap = resources.select(*RESOURCE_COLUMNS)
    df = snap.join(last, "res_id", "full_outer")
    changed = F.col("_l").isNotNull()
    cols = [F.col("res_id")]
    for c in RESOURCE_COLUMNS[1:]:
        if c in IMAGE_FIELDS:
            cols.append(F.when(changed, F.col(f"_l.after.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "last_updated":
            cols.append(F.when(changed, F.col("_l.change_ts")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    keep = ~changed | (F.col("_l.operation_type") != "DELETE")
    return df.where(keep).select(*cols)


def apply_changes(resources: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Every keyed resource change applied, whatever the calendar."""
    return merge_resource_changes(resources, distinct_changes(row_changes))


def resource_snapshot_merge(resources: DataFrame, row_changes: DataFrame,
                            holidays: DataFrame) -> DataFrame:
    """Only the changes the calendar policy allows reach the snapshot."""
    judged = judge_changes(distinct_changes(row_changes), holidays)
    return merge_resource_changes(resources, judged.where(F.col("verdict") != DENIED))


# Equivalent SQL (DuckDB) for as_of 2026-01-01 00:00:00.

APPEND_ROWS_SQL = """
SELECT log_id, res_id, date_used, quantity_used, department, operator_id, equipment_used, notes
FROM usage_log
UNION ALL
SELECT request_id, res_id, coalesce(requested_at, TIMESTAMP '2026-01-01 00:00:00'), quantity_used,
       department, operator_id, equipment_used, notes
FROM (SELECT DISTINCT ON (request_id) * FROM usage_requests)
"""

APPLY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM row_changes WHERE table_name = 'RESOURCES'),
l AS (SELECT record_id AS res_id,
             arg_max_null(operation_type, (change_ts, change_id)) AS op,
             arg_max_null(after, (change_ts, change_id)) AS img,
             max(change_ts) AS at
      FROM c GROUP BY record_id)
SELECT coalesce(r.res_id, l.res_id) AS res_id,
       CASE WHEN l.res_id IS NULL THEN r.name ELSE l.img.name END AS name,
       CASE WHEN l.res_id IS NULL THEN r.stock_level ELSE l.img.stock_level END AS stock_level,
       CASE WHEN l.res_id IS NULL THEN r.threshold ELSE l.img.threshold END AS threshold,
       CASE WHEN l.res_id IS NULL THEN r.supplier_id ELSE l.img.supplier_id END AS supplier_id,
       r.unit_of_measure, r.category,
       CASE WHEN l.res_id IS NULL THEN r.unit_price ELSE l.img.unit_price END AS unit_price,
       CASE WHEN l.res_id IS NULL THEN r.last_updated ELSE l.at END AS last_updated
FROM resources r FULL OUTER JOIN l ON r.res_id = l.res_id
WHERE l.res_id IS NULL OR l.op <> 'DELETE'
"""

# The same merge over the changes the calendar allows: a resource change on a
# listed holiday or on Monday to Friday is denied and never reaches the snapshot.
RESOURCE_SNAPSHOT_MERGE_SQL = APPLY_CHANGES_SQL.replace(
    "WHERE table_name = 'RESOURCES')",
    "WHERE table_name = 'RESOURCES' AND isodow(change_ts) > 5 AND NOT EXISTS "
    "(SELECT 1 FROM holidays h WHERE h.holiday_date = CAST(change_ts AS DATE)))", 1)
