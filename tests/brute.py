"""Plain-Python versions of the stateful rules, one row at a time, for tests."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

ACTIVE = {"Pending", "Approved", "Ordered"}
TERMINAL = {"Delivered", "Cancelled"}
STATUSES = ACTIVE | TERMINAL


def load(store: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(store, f"{name}.parquet")).to_pylist()


def once(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def post_usage(requests, resources):
    res = {r["res_id"]: r for r in resources}
    bal = {k: r["stock_level"] for k, r in res.items()}
    out = {}
    for r in sorted(once(requests, "request_id"), key=lambda r: (r["requested_at"], r["request_id"])):
        k, q = r["res_id"], r["quantity_used"]
        if k not in res:
            out[r["request_id"]] = ("REJECTED", "UNKNOWN_RESOURCE", None, False)
        elif q is None or q <= 0:
            out[r["request_id"]] = ("REJECTED", "INVALID_QUANTITY", bal[k], False)
        elif q > bal[k]:
            out[r["request_id"]] = ("REJECTED", "INSUFFICIENT_STOCK", bal[k], False)
        else:
            bal[k] -= q
            out[r["request_id"]] = ("ACCEPTED", None, bal[k], bal[k] < res[k]["threshold"])
    return out


def post_usage_capped(requests, resources):
    res = {r["res_id"]: r for r in resources}
    bal = {k: max(r["stock_level"], Decimal(0)) for k, r in res.items()}
    out = {}
    for r in sorted(once(requests, "request_id"), key=lambda r: (r["requested_at"], r["request_id"])):
        k, q = r["res_id"], r["quantity_used"]
        if k not in res or q is None or q <= 0:
            continue
        fill = min(q, bal[k])
        bal[k] -= fill
        if fill > 0:
            out[r["request_id"]] = (fill, bal[k])
    return out


def window_rate(usage, start, end=None):
    """(n, total) per res_id over usage once per log_id with start <= date_used (<= end)."""
    agg = defaultdict(lambda: [0, Decimal(0)])
    for u in once(usage, "log_id"):
        if u["date_used"] >= start and (end is None or u["date_used"] <= end):
            a = agg[u["res_id"]]
            a[0] += 1
            a[1] += u["quantity_used"]
    return agg


def reorder_qty(n, total, threshold):
    rate = total / n if n else Decimal(0)
    x = max(Decimal(37) * rate, 2 * threshold) if n else max(Decimal(0), 2 * threshold)
    return int(x.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def status_machine(changes, orders):
    """Per change (reason, status_before, status_after); per order the final row."""
    book = {o["order_id"]: dict(o) for o in orders}
    per_change, rejected = {}, defaultdict(int)
    credits = []
    for c in sorted(once(changes, "change_id"), key=lambda c: (c["changed_at"], c["change_id"])):
        o = book.get(c["order_id"])
        if o is None:
            per_change[c["change_id"]] = ("UNKNOWN_ORDER", None, None)
            continue
        before = o["status"]
        if before in TERMINAL:
            reason = "TERMINAL_STATUS"
        elif c["new_status"] not in STATUSES:
            reason = "INVALID_STATUS"
        else:
            reason = None
            o["status"] = c["new_status"]
            if c["new_status"] == "Approved":
                if o["approval_date"] is None:
                    o["approval_date"] = c["changed_at"]
                if o["approved_by"] is None:
                    o["approved_by"] = c["updated_by"]
            if c["new_status"] == "Delivered":
                if o["actual_delivery"] is None:
                    o["actual_delivery"] = c["changed_at"]
                credits.append((o["res_id"], o["quantity"], c["changed_at"]))
        if reason:
            rejected[c["order_id"]] += 1
        per_change[c["change_id"]] = (reason, before, o["status"])
    return per_change, book, rejected, credits


def lead(ts, days=7):
    return ts + timedelta(days=days)


def replay_summary(t, AS_OF):
    """Per resource (closing, used, received, automatic orders) of the interleaved replay."""
    res = {r["res_id"]: r for r in t["resources"]}
    per_change, book, _, credits = status_machine(t["status_changes"], t["reorders"])
    orders = {o["order_id"]: o for o in t["reorders"]}
    events = {k: [] for k in res}
    for q in once(t["usage_requests"], "request_id"):
        if q["res_id"] in res:
            events[q["res_id"]].append((q["requested_at"], 2, q["request_id"], q["quantity_used"]))
    for d in t["deliveries"]:
        ids, qs = d["res_ids"], d["quantities"]
        if ids is None or qs is None or len(ids) != len(qs):
            continue
        for pos, (k, q) in enumerate(zip(ids, qs)):
            if k in res and q is not None and q > 0:
                events[k].append((d["delivery_date"] or AS_OF, 1, d["batch_id"] * 100000 + pos, q))
    changes = {c["change_id"]: c for c in t["status_changes"]}
    for cid, (reason, before, after) in per_change.items():
        if reason is not None:
            continue
        c = changes[cid]
        o = orders[c["order_id"]]
        if o["res_id"] not in res:
            continue
        if after == "Delivered":
            events[o["res_id"]].append((c["changed_at"], 1, -cid, o["quantity"]))
        delta = int(after in ACTIVE) - int(before in ACTIVE)
        if delta:
            events[o["res_id"]].append((c["changed_at"], 0, cid, delta))
    active0 = {}
    for o in t["reorders"]:
        if o["status"] in ACTIVE:
            active0[o["res_id"]] = active0.get(o["res_id"], 0) + 1
    want = {}
    for k, evs in events.items():
        bal, active, autos, used, recv = res[k]["stock_level"], active0.get(k, 0), 0, 0, 0
        for ts, kind, _, v in sorted(evs):
            if kind == 0:
                active += v
            elif kind == 1:
                bal += v
                recv += v
            elif v is not None and 0 < v <= bal:
                before, bal, used = bal, bal - v, used + v
                if before >= res[k]["threshold"] > bal and active <= 0:
                    autos, active = autos + 1, active + 1
        want[k] = (bal, Decimal(used), Decimal(recv), autos)
    return want
