"""Integrity rules of the four core tables as violation rows.

Row-local rules (not-null, length, domain checks) and foreign keys are
evaluated in one pass per table: foreign keys leave a flag through a left
join to the parent's distinct keys, and each row yields an array of the
rules it breaks, which is exploded.  Key uniqueness and name uniqueness are
grouped counts.  The result is one row per distinct
``(table_name, record_key, rule)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reorders import STATUSES

NOT_NULL = {
    "suppliers": ["name", "contact"],
    "resources": ["name", "stock_level", "threshold", "supplier_id"],
    "usage_log": ["res_id", "date_used", "quantity_used"],
    "reorders": ["res_id", "order_date", "quantity", "status"],
}
MAX_LENGTH = {
    "suppliers": {"name": 50, "contact": 50},
    "resources": {"name": 50},
    "reorders": {"status": 20},
}
KEYS = {"suppliers": "supplier_id", "resources": "res_id", "usage_log": "log_id",
        "reorders": "order_id"}
# child table -> column -> (parent table, rule)
FOREIGN_KEYS = {
    "resources": {"supplier_id": ("suppliers", "FK_SUPPLIER")},
    "usage_log": {"res_id": ("resources", "FK_RESOURCE")},
    "reorders": {"supplier_id": ("suppliers", "FK_SUPPLIER"),
                 "res_id": ("resources", "FK_RESOURCE")},
}


def _row_rules(table: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Every row-local rule and foreign key of ``table`` in one pass.

    Foreign keys are left joins to the parent's distinct keys that leave a
    flag, so the rules of a row are evaluated together and exploded once.
    """
    rules = []
    for col, (parent, rule) in FOREIGN_KEYS.get(table, {}).items():
        keys = parents[parent].select(F.col(KEYS[parent]).alias(col)).distinct() \
            .withColumn(f"_has_{col}", F.lit(True))
        df = df.join(keys, col, "left")
        rules.append(F.when(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull(), F.lit(rule)))
    for c in NOT_NULL.get(table, []):
        rules.append(F.when(F.col(c).isNull(), F.lit(f"NOT_NULL_{c.upper()}")))
    for c, n in MAX_LENGTH.get(table, {}).items():
        rules.append(F.when(F.length(c) > n, F.lit(f"TOO_LONG_{c.upper()}")))
    if table == "resources":
        rules.append(F.when(F.col("stock_level") < 0, F.lit("CHECK_STOCK")))
        rules.append(F.when(F.col("threshold") <= 0, F.lit("CHECK_THRESHOLD")))
    if table == "usage_log":
        rules.append(F.when(F.col("quantity_used") <= 0, F.lit("CHECK_QUANTITY")))
    if table == "reorders":
        rules.append(F.when(F.col("quantity") <= 0, F.lit("CHECK_QUANTITY")))
        rules.append(F.when(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES),
                            F.lit("CHECK_STATUS")))
    key = F.col(KEYS[table]).cast("string")
    arr = F.filter(F.array(*rules), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), key.alias("record_key"),
                     F.explode(arr).alias("rule"))


def _duplicates(table: str, df: DataFrame) -> DataFrame:
    k = KEYS[table]
    return (df.groupBy(k).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.col(k).cast("string").alias("record_key"),
                    F.lit("DUPLICATE_KEY").alias("rule")))


def check_constraints(suppliers: DataFrame, resources: DataFrame, usage_log: DataFrame,
                      reorders: DataFrame) -> DataFrame:
    tables = {"suppliers": suppliers, "resources": resources, "usage_log": usage_log,
              "reorders": reorders}
    parts = []
    for name, df in tables.items():
        parts.append(_row_rules(name, df, tables))
        parts.append(_duplicates(name, df))
    shared = (resources.where(F.col("name").isNotNull()).groupBy("name")
              .agg(F.countDistinct("res_id").alias("_n")).where(F.col("_n") > 1))
    parts.append(resources.join(shared.select("name"), "name", "left_semi").select(
        F.lit("resources").alias("table_name"), F.col("res_id").cast("string").alias("record_key"),
        F.lit("UNIQUE_NAME").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def quality_summary(violations: DataFrame) -> DataFrame:
    """Per (table_name, rule): distinct violating keys and the smallest key as text."""
    return violations.groupBy("table_name", "rule").agg(
        F.countDistinct("record_key").alias("violations"),
        F.min("record_key").alias("example_key"))


# Equivalent SQL (DuckDB).

CHECK_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'suppliers' AS t, CAST(supplier_id AS VARCHAR) AS k, 'DUPLICATE_KEY' AS rule FROM suppliers
    GROUP BY supplier_id HAVING count(*) > 1
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'DUPLICATE_KEY' FROM resources
    GROUP BY res_id HAVING count(*) > 1
  UNION ALL SELECT 'usage_log', CAST(log_id AS VARCHAR), 'DUPLICATE_KEY' FROM usage_log
    GROUP BY log_id HAVING count(*) > 1
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'DUPLICATE_KEY' FROM reorders
    GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'NOT_NULL_NAME' FROM suppliers WHERE name IS NULL
  UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'NOT_NULL_CONTACT' FROM suppliers WHERE contact IS NULL
  UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'TOO_LONG_NAME' FROM suppliers WHERE length(name) > 50
  UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'TOO_LONG_CONTACT' FROM suppliers WHERE length(contact) > 50
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'NOT_NULL_NAME' FROM resources WHERE name IS NULL
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'NOT_NULL_STOCK_LEVEL' FROM resources WHERE stock_level IS NULL
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'NOT_NULL_THRESHOLD' FROM resources WHERE threshold IS NULL
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'NOT_NULL_SUPPLIER_ID' FROM resources WHERE supplier_id IS NULL
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'TOO_LONG_NAME' FROM resources WHERE length(name) > 50
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'CHECK_STOCK' FROM resources WHERE stock_level < 0
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'CHECK_THRESHOLD' FROM resources WHERE threshold <= 0
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'UNIQUE_NAME' FROM resources
    WHERE name IN (SELECT name FROM resources GROUP BY name HAVING count(DISTINCT res_id) > 1)
  UNION ALL SELECT 'resources', CAST(res_id AS VARCHAR), 'FK_SUPPLIER' FROM resources
    WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
  UNION ALL SELECT 'usage_log', CAST(log_id AS VARCHAR), 'NOT_NULL_RES_ID' FROM usage_log WHERE res_id IS NULL
  UNION ALL SELECT 'usage_log', CAST(log_id AS VARCHAR), 'NOT_NULL_DATE_USED' FROM usage_log WHERE date_used IS NULL
  UNION ALL SELECT 'usage_log', CAST(log_id AS VARCHAR), 'NOT_NULL_QUANTITY_USED' FROM usage_log WHERE quantity_used IS NULL
  UNION ALL SELECT 'usage_log', CAST(log_id AS VARCHAR), 'CHECK_QUANTITY' FROM usage_log WHERE quantity_used <= 0
  UNION ALL SELECT 'usage_log', CAST(log_id AS VARCHAR), 'FK_RESOURCE' FROM usage_log
    WHERE res_id IS NOT NULL AND res_id NOT IN (SELECT res_id FROM resources)
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'NOT_NULL_RES_ID' FROM reorders WHERE res_id IS NULL
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'NOT_NULL_ORDER_DATE' FROM reorders WHERE order_date IS NULL
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'NOT_NULL_QUANTITY' FROM reorders WHERE quantity IS NULL
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'NOT_NULL_STATUS' FROM reorders WHERE status IS NULL
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'TOO_LONG_STATUS' FROM reorders WHERE length(status) > 20
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'CHECK_QUANTITY' FROM reorders WHERE quantity <= 0
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'CHECK_STATUS' FROM reorders
    WHERE status NOT IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'FK_SUPPLIER' FROM reorders
    WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
  UNION ALL SELECT 'reorders', CAST(order_id AS VARCHAR), 'FK_RESOURCE' FROM reorders
    WHERE res_id IS NOT NULL AND res_id NOT IN (SELECT res_id FROM resources))
SELECT DISTINCT t AS table_name, k AS record_key, rule FROM v
"""

DATA_QUALITY_SUMMARY_SQL = """
SELECT table_name, rule, count(DISTINCT record_key) AS violations, min(record_key) AS example_key
FROM (""" + CHECK_CONSTRAINTS_SQL + """) GROUP BY table_name, rule
"""
