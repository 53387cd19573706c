"""Stateful queries against one-row-at-a-time Python versions over a whole store."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from stockwright.plans import operations, runs

from . import brute

AS_OF = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def t(store):
    names = ["resources", "usage_requests", "usage_log", "reorders", "reorder_requests",
             "status_changes", "suppliers", "deliveries", "row_changes"]
    return {n: brute.load(store, n) for n in names}


def test_post_usage(spark, store, t):
    want = brute.post_usage(t["usage_requests"], t["resources"])
    got = {r["request_id"]: (r["outcome"], r["reason"], r["balance_after"], r["below_threshold"])
           for r in operations.post_usage(spark, store).collect()}
    assert got == want


def test_post_usage_capped(spark, store, t):
    want = brute.post_usage_capped(t["usage_requests"], t["resources"])
    got = {r["request_id"]: (r["quantity_filled"], r["balance_after"])
           for r in operations.post_usage_capped(spark, store).collect()}
    assert got == want


def test_request_reorders(spark, store, t):
    res = {r["res_id"]: r for r in t["resources"]}
    active = {o["res_id"] for o in t["reorders"] if o["status"] in brute.ACTIVE}
    rate = brute.window_rate(t["usage_log"], AS_OF - timedelta(days=30))
    want = {}
    for q in sorted(brute.once(t["reorder_requests"], "request_id"),
                    key=lambda q: (q["requested_at"], q["request_id"])):
        k = q["res_id"]
        if k not in res:
            want[q["request_id"]] = ("UNKNOWN_RESOURCE", None)
        elif res[k]["stock_level"] >= res[k]["threshold"]:
            want[q["request_id"]] = ("NOT_BELOW_THRESHOLD", None)
        elif k in active:
            want[q["request_id"]] = ("ACTIVE_REORDER_EXISTS", None)
        else:
            active.add(k)
            n, total = rate.get(k, (0, Decimal(0)))
            qty = brute.reorder_qty(n, total, res[k]["threshold"])
            want[q["request_id"]] = (None, Decimal(qty) if qty > 0 else 2 * res[k]["threshold"])
    got = {r["request_id"]: (r["reason"], r["quantity"])
           for r in operations.request_reorders(spark, store).collect()}
    assert got == want


def test_status_machine_and_credits(spark, store, t):
    per_change, book, rejected, credits = brute.status_machine(t["status_changes"], t["reorders"])
    got = {r["order_id"]: r for r in operations.apply_status_changes(spark, store).collect()}
    assert set(got) == set(book)
    for oid, o in book.items():
        g = got[oid]
        assert (g["status"], g["approved_by"], g["approval_date"], g["actual_delivery"],
                g["rejected_changes"]) == (o["status"], o["approved_by"], o["approval_date"],
                                           o["actual_delivery"], rejected.get(oid, 0)), oid
    outcomes = {r["change_id"]: (r["reason"], r["status_before"], r["status_after"])
                for r in runs.order_status_run(spark, store).collect()}
    assert outcomes == per_change
    stock = {r["res_id"]: r["stock_level"] for r in t["resources"]}
    for res_id, q, _ in credits:
        if res_id in stock:
            stock[res_id] += q
    got_stock = {r["res_id"]: r["stock_level"]
                 for r in operations.credit_deliveries(spark, store).collect()}
    assert got_stock == stock


def test_stock_ledger(spark, store, t):
    res = {r["res_id"]: r["stock_level"] for r in t["resources"]}
    moves = {}
    for q in brute.once(t["usage_requests"], "request_id"):
        if q["res_id"] in res and q["quantity_used"] is not None and q["quantity_used"] > 0:
            m = moves.setdefault((q["res_id"], q["requested_at"].date()), [Decimal(0), Decimal(0)])
            m[0] += q["quantity_used"]
    for d in t["deliveries"]:
        ids, qs = d["res_ids"], d["quantities"]
        if ids is None or qs is None or len(ids) != len(qs):
            continue
        day = (d["delivery_date"] or AS_OF).date()
        for k, q in zip(ids, qs):
            if k in res and q is not None and q > 0:
                m = moves.setdefault((k, day), [Decimal(0), Decimal(0)])
                m[1] += q
    want, bal = {}, dict(res)
    for (k, day) in sorted(moves):
        used, recv = moves[(k, day)]
        bal[k] = bal[k] - used + recv
        want[(k, day)] = (used, recv, bal[k])
    got = {(r["res_id"], r["ledger_day"]): (r["used"], r["received"], r["closing_balance"])
           for r in operations.stock_ledger(spark, store).collect()}
    assert got == want


def test_auto_reorder(spark, store, t):
    res = {r["res_id"]: r for r in t["resources"]}
    active = {o["res_id"] for o in t["reorders"] if o["status"] in brute.ACTIVE}
    first = {}
    for c in brute.once(t["row_changes"], "change_id"):
        if c["table_name"] != "RESOURCES" or c["operation_type"] != "UPDATE":
            continue
        b, a = c["before"] or {}, c["after"] or {}
        vals = [b.get("stock_level"), b.get("threshold"), a.get("stock_level"), a.get("threshold")]
        if any(v is None for v in vals) or not (vals[0] >= vals[1] and vals[2] < vals[3]):
            continue
        k = c["record_id"]
        if k in active:
            continue
        key = (c["change_ts"], c["change_id"])
        if k not in first or key < first[k][0]:
            first[k] = (key, a["threshold"])
    usage = brute.once(t["usage_log"], "log_id")
    want = {}
    for k, ((ts, cid), thr) in first.items():
        rows = [u["quantity_used"] for u in usage if u["res_id"] == k
                and ts - timedelta(days=30) <= u["date_used"] <= ts]
        qty = brute.reorder_qty(len(rows), sum(rows, Decimal(0)), thr)
        sup = res[k]["supplier_id"] if k in res else None
        want[k] = (cid, Decimal(qty) if qty > 0 else 2 * thr, ts, brute.lead(ts), sup)
    got = {r["res_id"]: (r["change_id"], r["quantity"], r["order_date"], r["expected_delivery"],
                         r["supplier_id"]) for r in operations.auto_reorder(spark, store).collect()}
    assert got == want


def test_runs_are_idempotent(spark, store, scratch):
    first = sorted(runs.reorder_sweep_run(spark, store, out_dir=scratch).collect())
    again = sorted(runs.reorder_sweep_run(spark, store, out_dir=scratch).collect())
    assert first == again
    book = runs.extended_table(spark, store, scratch, "reorders")
    assert book.count() == book.select("order_id").distinct().count()
    a1 = runs.audit_trail_append(spark, store, out_dir=scratch + "/a").count()
    log1 = runs.extended_table(spark, store, scratch + "/a", "audit_log").count()
    runs.audit_trail_append(spark, store, out_dir=scratch + "/a")
    assert runs.extended_table(spark, store, scratch + "/a", "audit_log").count() == log1
    assert a1 == len({r["change_id"] for r in brute.load(store, "row_changes")})


def test_replenishment_replay(spark, store, t):
    check_replay(spark, store, t)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_and_posting_on_other_stores(spark, data_root, name):
    import os
    other = os.path.join(data_root, name)
    tables = {n: brute.load(other, n) for n in ["resources", "usage_requests", "reorders",
                                               "status_changes", "deliveries"]}
    check_replay(spark, other, tables)
    want = brute.post_usage(tables["usage_requests"], tables["resources"])
    got = {r["request_id"]: (r["outcome"], r["reason"], r["balance_after"], r["below_threshold"])
           for r in operations.post_usage(spark, other).collect()}
    assert got == want


def check_replay(spark, store, t):
    want = brute.replay_summary(t, AS_OF)
    got = {r["res_id"]: (r["closing_stock"], r["used"], r["received"], r["auto_orders"])
           for r in operations.replenishment_replay(spark, store).collect()}
    assert got == want


def test_stockout_risk_model(spark, store, t):
    import math
    start = AS_OF - timedelta(days=60)
    daily = {}
    for u in brute.once(t["usage_log"], "log_id"):
        if start <= u["date_used"] < AS_OF:
            key = (u["res_id"], u["date_used"].date())
            daily[key] = daily.get(key, 0.0) + float(u["quantity_used"])
    due = {}
    for o in t["reorders"]:
        exp = o["expected_delivery"] or AS_OF
        if o["status"] in brute.ACTIVE and exp <= AS_OF + timedelta(days=14):
            due[o["res_id"]] = due.get(o["res_id"], 0.0) + float(o["quantity"])
    got = {r["res_id"]: r for r in operations.stockout_risk_model(spark, store).collect()}
    for r in t["resources"]:
        k = r["res_id"]
        xs = [v for (rk, _), v in daily.items() if rk == k]
        mean = sum(xs) / 60
        var = max(sum(x * x for x in xs) / 60 - mean * mean, 0.0)
        supply = float(r["stock_level"]) + due.get(k, 0.0)
        sd = math.sqrt(var * 14)
        if sd > 0:
            risk = 1 - 0.5 * (1 + math.erf((supply - mean * 14) / sd / math.sqrt(2)))
        else:
            risk = 1.0 if (mean * 14 > supply or supply <= 0) else 0.0
        assert abs(got[k]["stockout_risk"] - risk) < 1e-6, k
        assert abs(got[k]["mean_daily_usage"] - mean) < 1e-6 * max(1, mean)


def test_supplier_scorecard(spark, store, t):
    res = {r["res_id"]: r for r in t["resources"]}
    got = {r["supplier_id"]: r for r in operations.supplier_scorecard(spark, store).collect()}
    per = {}
    for o in t["reorders"]:
        r = res.get(o["res_id"])
        sup = o["supplier_id"] if o["supplier_id"] is not None else (r and r["supplier_id"])
        if sup is None:
            continue
        per.setdefault(sup, []).append((o, r))
    for s in t["suppliers"]:
        rows = per.get(s["supplier_id"], [])
        g = got[s["supplier_id"]]
        assert g["orders"] == len(rows)
        delivered = [o for o, _ in rows if o["status"] == "Delivered"]
        assert g["delivered"] == len(delivered)
        timed = [o for o in delivered if o["actual_delivery"] and o["expected_delivery"]]
        on_time = [o for o in timed if o["actual_delivery"] <= o["expected_delivery"]]
        if timed:
            assert abs(g["on_time_rate"] - len(on_time) / len(timed)) < 1e-12
        value = sum((o["quantity"] * r["unit_price"] for o, r in rows
                     if o["status"] == "Delivered" and r and r["unit_price"] is not None),
                    Decimal(0))
        assert (g["delivered_value"] or Decimal(0)) == value
    scores = [r["score"] for r in operations.supplier_scorecard(spark, store).collect()]
    ranked = [x for x in scores if x is not None]
    assert ranked == sorted(ranked, reverse=True)


def test_reorder_point_advice(spark, store, t):
    import math
    start = AS_OF - timedelta(days=60)
    daily = {}
    for u in brute.once(t["usage_log"], "log_id"):
        if start <= u["date_used"] < AS_OF:
            key = (u["res_id"], u["date_used"].date())
            daily[key] = daily.get(key, 0.0) + float(u["quantity_used"])
    got = {r["res_id"]: r for r in operations.reorder_point_advice(spark, store).collect()}
    for r in t["resources"]:
        xs = [v for (k, _), v in daily.items() if k == r["res_id"]]
        mean = sum(xs) / 60
        var = max(sum(x * x for x in xs) / 60 - mean * mean, 0.0)
        point = math.ceil(mean * 7 + 1.65 * math.sqrt(var * 7))
        g = got[r["res_id"]]
        assert abs(g["suggested_threshold"] - point) <= 1   # ceil at a float boundary
        thr = float(r["threshold"])
        s = g["suggested_threshold"]
        want = "RAISE" if thr < s * 0.8 else "LOWER" if thr > s * 1.2 else "KEEP"
        assert g["advice"] == want
