"""Shortage incidents and simulated reorder points against plain Python, one event or day at a time."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stockwright.operators import replay, shortages
from stockwright.plans import operations, runs

from . import brute
from .builders import req, res, table, use

FILLER = Decimal("99999999.99")


@pytest.fixture(params=["sf0.01", "odd"])
def any_store(request, data_root):
    return os.path.join(data_root, request.param)


def incidents(store, as_of=datetime(2026, 1, 1)):
    """Stock moved event by event; a list of refusals is open from one receipt to the next."""
    stock = {r["res_id"]: r["stock_level"] for r in brute.load(store, "resources")}
    orders = {o["order_id"]: o for o in brute.load(store, "reorders")}
    changes = brute.load(store, "status_changes")
    moved, *_ = brute.status_machine(changes, orders.values())
    events = [(q["requested_at"], 2, q["request_id"], 0, q["res_id"], q["quantity_used"], q["department"])
              for q in brute.once(brute.load(store, "usage_requests"), "request_id")]
    for c in brute.once(changes, "change_id"):
        if moved[c["change_id"]][0] is None and c["new_status"] == "Delivered":
            o = orders[c["order_id"]]
            events.append((c["changed_at"], 1, -c["change_id"], 0, o["res_id"], o["quantity"], None))
    for d in brute.load(store, "deliveries"):
        if d["res_ids"] is not None and d["quantities"] is not None and len(d["res_ids"]) == len(d["quantities"]):
            events += [(d["delivery_date"] or as_of, 1, d["batch_id"], i, k, q, None)
                       for i, (k, q) in enumerate(zip(d["res_ids"], d["quantities"]))]
    refused, found = defaultdict(list), []

    def close(k, at):
        if refused[k]:
            rows = refused.pop(k)
            names = {(r[6] or "").strip().lower() for r in rows} - {""}
            found.append((k, rows[0][2], rows[0][0], at, len(rows), sum(r[5] for r in rows), len(names)))

    for e in sorted(events, key=lambda e: e[:4]):
        ts, kind, _, _, k, q, _ = e
        if k not in stock or q is None or q <= 0:
            continue
        if kind == 1:
            close(k, ts)
            stock[k] += q
        elif q <= stock[k]:
            stock[k] -= q
        else:
            refused[k].append(e)
    for k in list(refused):
        close(k, None)
    return found


def test_incidents_of_whole_stores(spark, any_store, scratch):
    got = runs.stockout_incidents(spark, any_store, out_dir=scratch).collect()
    assert got and sorted(map(tuple, got), key=str) == sorted(incidents(any_store), key=str)


def test_receipt_at_the_time_of_a_refusal_comes_first(spark):
    at = datetime(2025, 10, 1, 12)
    events = spark.createDataFrame(
        [(1, at, replay.USAGE, 5, 0, 900), (1, at, replay.CREDIT, 7, 0, 100), (1, at - timedelta(hours=30), replay.USAGE, 4, 0, 300),
         (1, at + timedelta(seconds=1), replay.USAGE, 6, 0, 800), (2, at, replay.CREDIT, 8, 0, 100)],
        "res_id long, ts timestamp_ntz, kind int, id long, line long, qty long")
    asked = table(spark, "usage_requests", [req(4, 1, at, 3, department=" "), req(5, 1, at, 9, department="Pit "),
                                            req(6, 1, at, 8, department="pit"), req(6, 1, at, 8, department="pit")])
    got = sorted(map(tuple, shortages.stockout_incidents(events, asked).collect()))
    assert got == [(1, 4, at - timedelta(hours=30), at, 1, Decimal(3), 0), (1, 5, at, None, 2, Decimal(17), 1)]
    assert shortages.stockout_incidents(events.limit(0), asked).count() == 0


def one_resource(stock, threshold, quantity, demand, factor):
    """(orders, days short, quantity short, summed closing stocks), one day at a time."""
    stock, due, orders, short_days, short, held = max(stock, Decimal(0)), None, 0, 0, Decimal(0), Decimal(0)
    for day, wanted in enumerate(demand):
        if due == day:
            stock, due = stock + quantity, None
        missing = max(wanted - stock, Decimal(0))
        stock -= wanted - missing
        short, short_days, held = short + missing, short_days + (missing > 0), held + stock
        if stock < factor * threshold and due is None and quantity > 0:
            due, orders = day + 7, orders + 1
    return orders, short_days, short, held


def check_simulation(got, resources, usage, quantities, first, days):
    demand = defaultdict(lambda: [Decimal(0)] * days)
    for u in brute.once(usage, "log_id"):
        day = (u["date_used"].date() - first).days
        if 0 <= day < days and 0 < u["quantity_used"] != FILLER:
            demand[u["res_id"]][day] += u["quantity_used"]
    found = {(r.res_id, r.factor): tuple(r)[2:] for r in got}
    assert len(found) == len(got) == 4 * len(resources)
    for r in resources:
        k = r["res_id"]
        want = {f: one_resource(r["stock_level"], r["threshold"], quantities[k], demand[k], f) for f in shortages.FACTORS}
        best = min(want, key=lambda f: (want[f][2], want[f][3], f))
        assert {f: found[k, f] for f in want} == {f: (*w, f == best) for f, w in want.items()}, k


def test_simulated_reorder_points_of_whole_stores(spark, any_store):
    resources, usage = brute.load(any_store, "resources"), brute.load(any_store, "usage_log")
    rate = brute.window_rate(usage, datetime(2025, 12, 2))
    quantities = {r["res_id"]: brute.reorder_qty(*rate[r["res_id"]], r["threshold"]) for r in resources}
    check_simulation(operations.reorder_policy_simulation(spark, any_store).collect(), resources, usage, quantities, date(2025, 9, 1), 122)


def test_simulation_without_usage_and_with_odd_thresholds(spark):
    rows = [res(1, "-5", "0.01"), res(2, "0.01", "0.03"), res(3, "7", "0"), res(4, "9", "10")]
    resources = table(spark, "resources", rows)
    used = [use(1, 4, "2025-09-01T10:00:00", 9), use(1, 4, "2025-09-01T10:00:00", 9), use(2, 4, "2025-09-03T00:00:00", "0.5"),
            use(3, 4, "2025-09-12T00:00:00", "99999999.99")]
    for usage in ([], used):
        log = table(spark, "usage_log", usage)
        got = shortages.simulate_reorder_points(resources, log, date(2025, 9, 1), date(2025, 9, 12)).collect()
        # The log is older than the 30 days that set the rate, so orders are twice the threshold.
        check_simulation(got, [r.asDict() for r in resources.collect()], [r.asDict() for r in log.collect()],
                         {1: 0, 2: 0, 3: 0, 4: 20}, date(2025, 9, 1), 12)
