"""Reports against values worked out in plain Python over whole stores."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from stockwright.plans import operations, read_path
from stockwright.streaming import stock_monitor

from . import brute
from .builders import req, res, table, use

AS_OF = datetime(2026, 1, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def any_store(request, data_root):
    return os.path.join(data_root, request.param)


def month(at):
    return at.date().replace(day=1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def numbers(text):
    return None if text is None else {k: float(v) if isinstance(v, (int, float)) else v for k, v in json.loads(text).items()}


def test_purchase_cost(spark, any_store):
    resources = {r["res_id"]: r for r in brute.load(any_store, "resources")}
    names = {s["supplier_id"]: s["name"] for s in brute.load(any_store, "suppliers")}
    want = defaultdict(lambda: [0, Decimal(0), 0])
    for o in brute.load(any_store, "reorders"):
        r = resources.get(o["res_id"], {})
        supplier = o["supplier_id"] if o["supplier_id"] is not None else r.get("supplier_id")
        entry, price = want[month(o["order_date"]), supplier, o["status"]], r.get("unit_price") or 0
        entry[0] += 1
        if price > 0 and o["quantity"] > 0:
            entry[1] += o["quantity"] * price
        else:
            entry[2] += 1
    got = rows(operations.purchase_cost_report(spark, any_store))
    assert {r[:3]: (r[3], list(r[4:])) for r in got} == {k: (names.get(k[1]), v) for k, v in want.items()} and len(got) == len(want)


def test_monthly_kpis(spark, any_store):
    cost = defaultdict(Decimal)
    for r in operations.consumption_cost_report(spark, any_store).collect():
        cost[r.month] += r.cost
    orders = brute.load(any_store, "reorders")
    placed = Counter(month(o["order_date"]) for o in orders)
    delivered = [o for o in orders if o["status"] == "Delivered" and o["actual_delivery"]]
    done = Counter(month(o["actual_delivery"]) for o in delivered)
    denied = Counter(month(a["operation_date"]) for a in brute.load(any_store, "audit_log") if a["status"] == "DENIED")
    got = {r.month: r for r in operations.monthly_kpis(spark, any_store).collect()}
    assert got.keys() == cost.keys() | placed.keys() | done.keys() | denied.keys()
    for m, r in got.items():
        assert (r.consumption_cost, r.orders_placed, r.orders_delivered, r.denied_changes) == (cost[m], placed[m], done[m], denied[m])
        due = [o["actual_delivery"] <= o["expected_delivery"] for o in delivered if month(o["actual_delivery"]) == m and o["expected_delivery"]]
        assert r.on_time_pct == (pytest.approx(100 * sum(due) / len(due)) if due else None)
        before = cost.get((m - timedelta(days=1)).replace(day=1))
        assert r.cost_change_pct == (pytest.approx(float((cost[m] - before) / before * 100)) if before else None)


def test_explosives_usage(spark, any_store):
    watched = {r["res_id"]: r["name"] for r in brute.load(any_store, "resources") if (r["category"] or "").strip(" ").lower() == "explosives"}
    want = defaultdict(list)
    for u in brute.once(brute.load(any_store, "usage_log"), "log_id"):
        if u["res_id"] in watched:
            want[u["res_id"], u["date_used"].date()].append((u["quantity_used"], (u["operator_id"] or "").strip(" ") and u["operator_id"]))
    got = {r[:2]: r[2:] for r in rows(operations.explosives_usage_report(spark, any_store))}
    assert got == {k: (watched[k[0]], len(v), sum(q for q, _ in v), len({o for _, o in v if o}), sum((q for q, o in v if not o), Decimal(0)))
                   for k, v in want.items()} and want


def test_listing_counts_and_audit_summaries(spark, any_store):
    names = {r["res_id"]: r["name"] for r in brute.load(any_store, "resources")}
    orders = sorted((o for o in brute.load(any_store, "reorders") if o["res_id"] in names), key=lambda o: (o["order_date"], o["order_id"]), reverse=True)
    assert rows(read_path.reorder_listing(spark, any_store)) == [
        (o["order_id"], names[o["res_id"]], o["order_date"], o["quantity"], o["status"], o["expected_delivery"]) for o in orders]
    assert sorted(rows(read_path.count_summary(spark, any_store))) == sorted(
        (f"{t.upper().replace('_', ' ')}: {len(brute.load(any_store, t))}",) for t in ("suppliers", "resources", "usage_log", "reorders"))
    recent = [a for a in brute.load(any_store, "audit_log") if a["operation_date"] >= AS_OF - timedelta(days=7)]
    status = Counter(a["status"] for a in recent)
    rate = (Decimal(status["SUCCESS"]) / len(recent) * 100).quantize(Decimal("0.1"), "ROUND_HALF_UP")
    assert rows(operations.audit_summary(spark, any_store)) == [(len(recent), status["SUCCESS"], status["DENIED"], float(rate))]
    groups = Counter((a["table_name"], a["operation_type"], a["status"]) for a in recent)
    assert rows(operations.audit_by_table(spark, any_store)) == [
        (*k, n) for k, n in sorted(groups.items(), key=lambda g: [(v is None, v or "") for v in g[0]])]


def test_denied_changes_are_audited(spark, any_store):
    gate = {r.change_id: r.restriction for r in operations.gate_changes(spark, any_store).where("verdict = 'DENIED'").collect()}
    images = {"INSERT": ((), ()), "UPDATE": (("name", "stock_level", "threshold", "unit_price"),) * 2,
              "DELETE": (("name", "stock_level", "threshold", "supplier_id"), ())}

    def image(row, keys):
        return {k: float(v) if isinstance(v, (int, Decimal)) else v for k, v in ((k, (row or {}).get(k)) for k in keys)} if keys else None

    want = {c["change_id"]: (image(c["before"], images[c["operation_type"]][0]), image(c["after"], images[c["operation_type"]][1]),
                             c["change_ts"], c["user_name"], str(c["record_id"]), c["machine_name"], "DENIED",
                             f"Operation restricted: {gate[c['change_id']]}")
            for c in brute.load(any_store, "row_changes") if c["change_id"] in gate}
    got = {r.change_id: (numbers(r.old_values), numbers(r.new_values), r.operation_date, r.user_name, r.record_id, r.machine_name,
                         r.status, r.error_message) for r in operations.audit_denied_changes(spark, any_store).collect()}
    assert got == want and want


def test_orders_too_large_are_listed_in_full(spark, scratch):
    # Made-up stock: resource 1 has one huge usage, resource 2 a huge threshold.
    tables = {"resources": [res(1, 1, 5), res(2, 1, 60_000_000), res(3, 1, 5)], "usage_log": [use(1, 1, "2025-12-20 00:00:00", "99999999.99")],
              "suppliers": [{"supplier_id": 1, "name": "s", "contact": "c"}], "reorders": [], "row_changes": [],
              "reorder_requests": [{"request_id": 9, "res_id": 1, "requested_at": "2025-12-30 00:00:00"},
                                   {"request_id": 10, "res_id": 3, "requested_at": "2025-12-30 00:00:00"}]}
    for name, made in tables.items():
        table(spark, name, made).write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(rows(operations.failed_reorders(spark, scratch).select("source", "source_id", "quantity"))) == [
        ("REQUEST", 9, Decimal(3700000000)), ("SWEEP", 1, Decimal(3700000000)), ("SWEEP", 2, Decimal(120000000))]


def test_monitor_orders_and_audit_rows(spark, scratch):
    # Two requests of one second take stock below the threshold; the rate counts only those up to the first to do so.
    tables = {"resources": [res(1, 100, 50, name="Drill"), res(2, 100_000_000 - 1, 99_999_998, name="Bulk")],
              "usage_log": [use(5, 1, "2025-12-01 00:00:00", 10)], "reorders": [],
              "usage_requests": [req(1, 1, "2025-12-10 00:00:00", 60, department="Ops"), req(2, 1, "2025-12-10 00:00:00", 30),
                                 req(3, 1, "2025-12-11 00:00:00", 500), req(4, 2, "2025-12-12 00:00:00", 5)]}
    for name, made in tables.items():
        table(spark, name, made).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    orders = stock_monitor.stream_stock_monitor_orders(spark, scratch, f"{scratch}/out").collect()
    assert [(r.res_id, r.request_id, r.quantity, r.expected_delivery, r.supplier_id) for r in orders] == [
        (1, 1, Decimal(37 * 35), datetime(2025, 12, 17), 1)]
    added = spark.read.parquet(f"{scratch}/out/reorders_additions").collect()
    assert [(r.res_id, r.quantity, r.status) for r in added] == [(1, Decimal(37 * 35), "Pending")]
    audit = stock_monitor.stream_stock_monitor_audit(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.request_id, r.operation_type, r.status, r.error_message) for r in audit if r.error_message) == [
        (1, "AUTO_REORDER", "SUCCESS", "Automatic reorder triggered for Drill"), (3, "INSERT", "ERROR", "INSUFFICIENT_STOCK"),
        (4, "AUTO_REORDER_ERROR", "ERROR", "Failed to create auto-reorder: quantity too large")]
    by_key = {(r.request_id, r.operation_type): (numbers(r.old_values), numbers(r.new_values)) for r in audit}
    assert len(by_key) == len(audit) == 6 and by_key[3, "INSERT"] == by_key[4, "AUTO_REORDER_ERROR"] == (None, None)
    assert by_key[1, "INSERT"] == (None, {"res_id": 1, "date_used": "2025-12-10 00:00:00", "quantity_used": 60, "department": "Ops"})
    assert by_key[1, "AUTO_REORDER"] == ({"old_stock": 100, "threshold": 50}, {"new_stock": 40, "reorder_qty": 1295})
