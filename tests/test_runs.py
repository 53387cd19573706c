"""What the write-side runs write: conservation, disjointness and idempotent reruns."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stockwright.plans import operations, runs
from stockwright.sources import sinks
from stockwright.sources.store import read_table, table_path
from stockwright.streaming import usage_ingest

from .builders import res, table, use


def _read(spark, out, name):
    return spark.read.parquet(os.path.join(out, name))


def _stock(df):
    return {r["res_id"]: r["stock_level"] for r in df.select("res_id", "stock_level").collect()}


def test_usage_posting_run_conserves_stock_and_appends_once(spark, store, scratch):
    # results are read back from the run's files, which a rerun replaces: keep them
    outcomes = spark.createDataFrame(runs.usage_posting_run(spark, store, out_dir=scratch)
                                     .collect())
    acc = outcomes.where(F.col("outcome") == "ACCEPTED")
    reqs = read_table(spark, store, "usage_requests").dropDuplicates(["request_id"])
    used = {r["res_id"]: r["u"] for r in acc.join(reqs.select("request_id", "quantity_used"),
                                                  "request_id")
            .groupBy("res_id").agg(F.sum("quantity_used").alias("u")).collect()}
    opening = _stock(read_table(spark, store, "resources"))
    closing = _stock(_read(spark, scratch, "resources"))
    assert closing == {k: v - used.get(k, Decimal(0)) for k, v in opening.items()}
    assert min(closing[k] - min(opening[k], 0) for k in closing) >= 0
    adds = _read(spark, scratch, "usage_log_additions").count()
    assert adds == acc.count()
    runs.usage_posting_run(spark, store, out_dir=scratch)
    assert _read(spark, scratch, "usage_log_additions").count() == adds
    rejected = _read(spark, scratch, "rejected_requests").count()
    assert rejected == outcomes.where(F.col("outcome") == "REJECTED").count()
    orders = _read(spark, scratch, "auto_orders")
    assert orders.count() == orders.select("res_id").distinct().count()


def test_order_status_run_credits_each_delivered_order_once(spark, store, scratch):
    outcomes = runs.order_status_run(spark, store, out_dir=scratch)
    newly = outcomes.where((F.col("outcome") == "ACCEPTED") & (F.col("status_after") == "Delivered"))
    assert newly.count() == newly.select("order_id").distinct().count()
    orders = read_table(spark, store, "reorders")
    credit = {r["res_id"]: r["c"] for r in newly.join(orders.select("order_id", "res_id", "quantity"),
                                                      "order_id")
              .groupBy("res_id").agg(F.sum("quantity").alias("c")).collect()}
    opening = _stock(read_table(spark, store, "resources"))
    closing = _stock(_read(spark, scratch, "resources"))
    assert closing == {k: v + credit.get(k, Decimal(0)) for k, v in opening.items()}
    book = _read(spark, scratch, "reorders")
    assert book.count() == orders.count()


def test_bulk_delivery_run_credits_successes_and_stamps_as_of(spark, store, scratch):
    runs.bulk_delivery_run(spark, store, out_dir=scratch)
    snap = _read(spark, scratch, "resources")
    dated = {r["res_id"]: r for r in snap.collect()}
    opening = {r["res_id"]: r for r in read_table(spark, store, "resources").collect()}
    for k, r in dated.items():
        if r["stock_level"] != opening[k]["stock_level"]:
            assert str(r["last_updated"]) == "2026-01-01 00:00:00"
            assert r["stock_level"] > opening[k]["stock_level"]
    rejected = _read(spark, scratch, "rejected_batches")
    assert rejected.where(F.col("reason") != "LENGTH_MISMATCH").count() == 0


@pytest.mark.parametrize("ingest", [runs.usage_log_ingest, usage_ingest.usage_stream_ingest])
def test_ingest_deals_a_long_log_to_more_tasks(spark, scratch, monkeypatch, ingest):
    monkeypatch.setattr(sinks, "TASK_ROWS", 50)
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "out")
    table(spark, "resources", [res(1, 10, 2)]).write.parquet(table_path(store, "resources"))
    table(spark, "usage_log", [use(i, 1, "2025-12-01 08:00:00", 1) for i in range(500)]).write.parquet(table_path(store, "usage_log"))
    rows = ingest(spark, store, out_dir=out)
    # All rows are of one day, so each task that writes any writes one file.
    assert rows.count() == 500 and len(rows.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _nearly_full_store(spark, scratch):
    """A store whose only resource is one unit below the most that the stored column holds."""
    tables = {"resources": [res(1, "99999999.00", 10)],
              "deliveries": [dict(batch_id=1, res_ids=[1, 1], quantities=[2, 3])],
              "reorders": [dict(order_id=7, res_id=1, order_date="2025-12-01 08:00:00", quantity=5, status="Approved")],
              "status_changes": [dict(change_id=1, order_id=7, changed_at="2025-12-02 08:00:00", new_status="Delivered")]}
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(table_path(os.path.join(scratch, "store"), name))
    return os.path.join(scratch, "store"), os.path.join(scratch, "out")


def test_receipts_may_lift_stock_past_the_stored_width(spark, scratch):
    full, out = _nearly_full_store(spark, scratch)
    for run in (runs.bulk_delivery_run, runs.order_status_run):
        assert [r.outcome for r in run(spark, full, out_dir=out).collect()] == ["ACCEPTED"]
        assert _stock(_read(spark, out, "resources")) == {1: Decimal("100000004.00")}


def test_bulk_delivery_returns_outcomes_when_stock_outgrows_the_stored_width(spark, scratch):
    full, out = _nearly_full_store(spark, scratch)
    batch, = runs.bulk_delivery(spark, full, out_dir=out).collect()
    assert (batch.outcome, batch.success_count, batch.failure_count) == ("ACCEPTED", 2, 0)
    assert _stock(_read(spark, out, "resources")) == {1: Decimal("100000004.00")}


def test_change_control_run_writes_violations_audit_and_merged_snapshot(spark, store, scratch):
    gate = runs.change_control_run(spark, store, out_dir=scratch)
    denied = gate.where(F.col("verdict") == "DENIED").count()  # counted before the rerun
    stored_v = read_table(spark, store, "security_violations").count()
    def extended(name):
        return runs.extended_table(spark, store, scratch, name).count()

    assert extended("security_violations") == stored_v + denied
    trail = operations.audit_trail(spark, store).count()
    stored_a = read_table(spark, store, "audit_log").count()
    assert extended("audit_log") == stored_a + trail
    merged = sorted(_read(spark, scratch, "resources").collect())
    assert merged == sorted(runs.resource_snapshot_merge(spark, store,
                                                         out_dir=scratch + "/m").collect())
    runs.change_control_run(spark, store, out_dir=scratch)
    assert extended("security_violations") == stored_v + denied
    assert extended("audit_log") == stored_a + trail


def test_usage_log_ingest_partitions_by_day_and_splits_all_ids(spark, store, scratch):
    table = spark.createDataFrame(runs.usage_log_ingest(spark, store, out_dir=scratch).collect())
    days = [d for d in os.listdir(os.path.join(scratch, "usage_log")) if d.startswith("usage_day=")]
    assert len(days) == table.select("usage_day").distinct().count()
    q = _read(spark, scratch, "quarantine").select("log_id")
    kept = table.select("log_id")
    assert kept.join(q, "log_id").count() == 0
    total = read_table(spark, store, "usage_log").select("log_id").distinct().count()
    assert kept.count() + q.count() == total
    again = runs.usage_log_ingest(spark, store, out_dir=scratch)
    assert sorted(again.collect()) == sorted(table.collect())


def test_posting_orders_count_stored_and_posted_usage(spark, store, scratch):
    runs.usage_posting_run(spark, store, out_dir=scratch)
    resources = {r.res_id: r for r in read_table(spark, store, "resources").collect()}
    active = {r.res_id for r in read_table(spark, store, "reorders").collect()
              if r.status in ("Pending", "Approved", "Ordered")}
    usage = {r.log_id: r for r in read_table(spark, store, "usage_log").collect()}
    used = defaultdict(list)
    for r in usage.values():
        used[r.res_id].append((r.date_used, r.quantity_used))
    requests = {r.request_id: r for r in read_table(spark, store, "usage_requests").collect()}
    balance = {k: r.stock_level for k, r in resources.items()}
    want = {}
    for r in sorted(requests.values(), key=lambda r: (r.requested_at, r.request_id)):
        if r.res_id not in balance or not r.quantity_used or not 0 < r.quantity_used <= balance[r.res_id]:
            continue
        before, threshold = balance[r.res_id], resources[r.res_id].threshold
        balance[r.res_id] -= r.quantity_used
        used[r.res_id].append((r.requested_at, r.quantity_used))
        if before >= threshold > balance[r.res_id] and r.res_id not in active:
            active.add(r.res_id)
            recent = [q for t, q in used[r.res_id] if q is not None
                      and r.requested_at - timedelta(days=30) <= t <= r.requested_at]
            size = max(37 * Fraction(sum(recent)) / len(recent), 2 * Fraction(threshold))
            want[r.res_id] = (r.request_id, math.floor(size + Fraction(1, 2)), threshold)
    orders = _read(spark, scratch, "auto_orders").collect()
    assert want and {r.res_id: (r.request_id, r.quantity, r.threshold) for r in orders} == want
    logged = _read(spark, scratch, "audit_log_additions").where("operation_type = 'AUTO_REORDER'")
    assert {int(r.record_id): Decimal(str(json.loads(r.old_values)["threshold"]))
            for r in logged.collect()} == {k: v[2] for k, v in want.items()}


def test_a_later_sweep_adds_no_second_order(spark, store, scratch):
    first = runs.reorder_sweep_run(spark, store, out_dir=scratch).count()
    assert first and _read(spark, scratch, "summary").first()[0] == first
    assert runs.reorder_sweep_run(spark, store, out_dir=scratch).count() == first
    assert _read(spark, scratch, "summary").first()[0] == 0
    assert runs.reorder_sweep_run(spark, store, out_dir=scratch, as_of="2026-01-02 00:00:00").count() == 0
    assert _read(spark, scratch, "summary").first()[0] == 0
    assert _read(spark, scratch, "reorders_additions").count() == first


def test_an_order_too_large_is_set_aside(spark, data_root, scratch):
    store = os.path.join(data_root, "sf0.1")
    outcomes = runs.request_reorders(spark, store, out_dir=scratch)
    created = outcomes.where("outcome = 'CREATED'")
    failed = _read(spark, scratch, "failed_orders")
    assert _read(spark, scratch, "reorders_additions").count() + failed.count() == created.count()
    assert failed.count() == created.where("quantity IS NULL").count()
    assert {r.reason for r in failed.collect()} <= {"QUANTITY_TOO_LARGE"}


def test_audit_report_has_its_four_sections(spark, store, scratch):
    report = runs.audit_report_run(spark, store, out_dir=scratch).collect()
    parts = defaultdict(list)
    for r in report:
        parts[r.section].append(r)
    assert set(parts) == {"SUMMARY", "BY_TABLE", "DENIED", "TOP_USERS"}
    assert sum(r.operation_count for r in parts["BY_TABLE"]) == parts["SUMMARY"][0].total
    assert 0 < len(parts["DENIED"]) <= 10 and 0 < len(parts["TOP_USERS"]) <= 5


def test_replay_writes_the_rebuilt_order_book(spark, store, scratch):
    totals = runs.replenishment_replay(spark, store, out_dir=scratch)
    book = _read(spark, scratch, "reorders")
    stored = read_table(spark, store, "reorders").select("order_id")
    raised = book.join(stored, "order_id", "left_anti").collect()
    assert {r.res_id for r in raised} == {r.res_id for r in totals.where("auto_orders > 0").collect()}
    assert raised and all(r.quantity > 0 and r.status == "Pending" for r in raised)
    assert book.count() == stored.count() + len(raised)
