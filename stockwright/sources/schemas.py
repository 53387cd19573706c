"""Declared schemas of the store tables.

Quantities and money are ``decimal(10,2)``, ids are 64-bit, and every
timestamp is a timestamp without time zone, so results never depend on the
session time zone.
"""

from pyspark.sql import types as T

DEC = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
L = T.LongType()
S = T.StringType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IMAGE = _schema(
    ("res_id", L), ("name", S), ("stock_level", DEC), ("threshold", DEC),
    ("supplier_id", L), ("unit_price", DEC), ("date_used", TS),
    ("quantity_used", DEC), ("department", S), ("quantity", DEC), ("status", S),
)

SCHEMAS = {
    "suppliers": _schema(
        ("supplier_id", L), ("name", S), ("contact", S), ("email", S),
        ("phone", S), ("address", S)),
    "resources": _schema(
        ("res_id", L), ("name", S), ("stock_level", DEC), ("threshold", DEC),
        ("supplier_id", L), ("unit_of_measure", S), ("category", S),
        ("unit_price", DEC), ("last_updated", TS)),
    "usage_log": _schema(
        ("log_id", L), ("res_id", L), ("date_used", TS), ("quantity_used", DEC),
        ("department", S), ("operator_id", S), ("equipment_used", S), ("notes", S)),
    "later_usage": _schema(
        ("log_id", L), ("res_id", L), ("date_used", TS), ("quantity_used", DEC)),
    "reorders": _schema(
        ("order_id", L), ("res_id", L), ("supplier_id", L), ("order_date", TS),
        ("quantity", DEC), ("status", S), ("expected_delivery", TS),
        ("approved_by", S), ("approval_date", TS), ("actual_delivery", TS)),
    "holidays": _schema(
        ("holiday_id", L), ("holiday_date", T.DateType()), ("holiday_name", S),
        ("is_recurring", S), ("recurrence_type", S), ("created_date", TS),
        ("created_by", S)),
    "usage_requests": _schema(
        ("request_id", L), ("res_id", L), ("requested_at", TS),
        ("quantity_used", DEC), ("department", S), ("operator_id", S),
        ("equipment_used", S), ("notes", S)),
    "reorder_requests": _schema(
        ("request_id", L), ("res_id", L), ("requested_at", TS), ("approved_by", S)),
    "status_changes": _schema(
        ("change_id", L), ("order_id", L), ("changed_at", TS), ("new_status", S),
        ("updated_by", S)),
    "deliveries": _schema(
        ("batch_id", L), ("res_ids", T.ArrayType(L, True)),
        ("quantities", T.ArrayType(DEC, True)), ("delivery_date", TS)),
    "row_changes": _schema(
        ("change_id", L), ("change_ts", TS), ("table_name", S),
        ("operation_type", S), ("record_id", L), ("before", IMAGE),
        ("after", IMAGE), ("user_name", S), ("ip_address", S),
        ("session_id", S), ("machine_name", S)),
    "audit_log": _schema(
        ("audit_id", L), ("table_name", S), ("operation_type", S),
        ("operation_date", TS), ("user_name", S), ("record_id", S),
        ("old_values", S), ("new_values", S), ("status", S),
        ("error_message", S), ("ip_address", S), ("session_id", S),
        ("machine_name", S)),
    "security_violations": _schema(
        ("violation_id", L), ("violation_date", TS), ("user_name", S),
        ("attempted_operation", S), ("attempted_table", S),
        ("restriction_type", S), ("violation_details", S), ("ip_address", S),
        ("session_info", S)),
}

CORE_TABLES = ("suppliers", "resources", "usage_log", "reorders")

# Audit rows produced from the change feed share this column layout.
AUDIT_COLUMNS = [
    "change_id", "table_name", "operation_type", "operation_date", "user_name",
    "record_id", "old_values", "new_values", "status", "error_message",
    "ip_address", "session_id", "machine_name",
]
