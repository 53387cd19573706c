"""SQL access through temporary views and SQL functions."""

from __future__ import annotations

from stockwright.plans import read_path
from stockwright.plans.views import register_store

from .helpers import rows_of, same_rows


def test_views_answer_like_the_jobs(spark, store):
    names = register_store(spark, store)
    assert {"usage_log", "low_stock_report", "audit_trail"} <= set(names)
    got = rows_of(spark.sql("SELECT * FROM low_stock_report"))
    assert same_rows(got, rows_of(read_path.low_stock_report(spark, store)))


def test_sql_functions_match_the_operators(spark, store):
    register_store(spark, store)
    mism = spark.sql("""
        SELECT count(*) AS n FROM resource_forecast f JOIN resources r USING (res_id)
        LEFT JOIN (SELECT res_id, count(*) AS n, sum(quantity_used) AS total
                   FROM (SELECT DISTINCT log_id, res_id, quantity_used FROM usage_log
                         WHERE date_used >= TIMESTAMP_NTZ '2025-12-02 00:00:00')
                   GROUP BY res_id) u USING (res_id)
        WHERE f.reorder_quantity <> reorder_units(u.total, u.n, r.threshold)
           OR f.stock_status <> stock_status_label(r.stock_level, r.threshold)""").first()["n"]
    assert mism == 0
    r = spark.sql("SELECT restriction_at(TIMESTAMP_NTZ '2024-01-21 10:00:00', false) AS a, "
                  "restriction_at(TIMESTAMP_NTZ '2024-01-22 10:00:00', false) AS b").first()
    assert (r["a"], r["b"]) == (None, "WEEKDAY_RESTRICTION")
