"""Planning and cost jobs against plain Python over whole stores, and exhaustive search on small ones."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from stockwright.operators import allocation, change_points, costs, demand
from stockwright.plans import operations, runs
from stockwright.sources.store import read_table
from stockwright.streaming import watches

from . import brute
from .builders import res, table, use

AS_OF = datetime(2026, 1, 1)
FILLER = Decimal("99999999.99")


@pytest.fixture(params=["sf0.01", "odd"])
def any_store(request, data_root):
    return os.path.join(data_root, request.param)


def costed(store):
    prices = {r["res_id"]: r["unit_price"] for r in brute.load(store, "resources")}
    return prices, [u for u in brute.once(brute.load(store, "usage_log"), "log_id")
                    if (prices.get(u["res_id"]) or 0) > 0 and 0 < u["quantity_used"] != FILLER]


def test_cost_classes(spark, any_store):
    prices, usage = costed(any_store)
    cost, last = defaultdict(Decimal), {}
    for u in usage:
        cost[u["res_id"]] += u["quantity_used"] * prices[u["res_id"]]
    for u in brute.load(any_store, "usage_log"):
        last[u["res_id"]] = max(last.get(u["res_id"], u["date_used"]), u["date_used"])
    total, before, want = sum(cost.values()), Decimal(0), {}
    for r in sorted(brute.load(any_store, "resources"), key=lambda r: (-cost[r["res_id"]], r["res_id"])):
        c, p = cost[r["res_id"]], r["unit_price"]
        name = "A" if c and before * 100 < 80 * total else "B" if c and before * 100 < 95 * total else "C"
        want[r["res_id"]] = (c, None if p is None else r["stock_level"] * p, last.get(r["res_id"]), name)
        before += c
    got = {r[0]: tuple(r[1:]) for r in operations.inventory_cost_classes(spark, any_store).collect()}
    assert got == want


def test_equal_costs_rank_by_id(spark):
    stock = table(spark, "resources", [res(i, 1, 1, unit_price=2) for i in range(1, 12)])
    log = table(spark, "usage_log", [use(i, i, "2025-12-01 00:00:00", 5) for i in range(1, 11)])
    found = {r.res_id: r.cost_class for r in costs.inventory_cost_classes(stock, log).collect()}
    assert "".join(found[i] for i in range(1, 12)) == "AAAAAAAABBC"
    assert costs.inventory_cost_classes(stock, log.where("false")).where("cost_class != 'C'").count() == 0


def test_price_variance(spark, any_store):
    prices, usage = costed(any_store)
    feed = defaultdict(list)
    for c in sorted(brute.once(brute.load(any_store, "row_changes"), "change_id"), key=lambda c: (c["change_ts"], c["change_id"])):
        if c["table_name"] == "RESOURCES":
            feed[c["record_id"]].append((c["change_ts"], *((c[i] or {}).get("unit_price") or 0 for i in ("before", "after"))))
    want = defaultdict(lambda: [Decimal(0)] * 3)
    for u in usage:
        seen = [new for at, _, new in feed[u["res_id"]] if at <= u["date_used"] and new > 0]
        later = [old for at, old, _ in feed[u["res_id"]] if at > u["date_used"] and old > 0]
        now = prices[u["res_id"]]
        then, q = (seen[-1:] or later[:1] or [now])[0], u["quantity_used"]
        key = (u["res_id"], u["date_used"].date().replace(day=1))
        want[key] = [a + b for a, b in zip(want[key], (q, q * then, q * now))]
    got = {(r.res_id, r.month): [r.quantity, r.cost_then, r.cost_now] for r in operations.price_variance_report(spark, any_store).collect()}
    assert got == want
    total = operations.consumption_cost_report(spark, any_store).agg({"cost": "sum"}).first()[0]
    assert sum(v[2] for v in got.values()) == total


def test_price_variance_joins_only_monthly_sums(spark):
    tables = [table(spark, "usage_log", [use(1, 1, "2025-12-01 08:00:00", 2)]), table(spark, "resources", [res(1, 10, 2, unit_price=3)]),
              table(spark, "row_changes", [])]
    found = costs.price_variance(*tables)
    assert found.first().cost_then == 6
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # A join of single rows would send the whole usage log through one more shuffle.
    assert plan.count("Join ") == 1 and plan.index("Aggregate") < plan.index("Join ") < plan.index("Window")


def test_forecast_beats_the_normal_distribution(spark, any_store, scratch):
    got = runs.demand_forecast(spark, any_store, out_dir=scratch).collect()
    used = defaultdict(Decimal)
    for u in brute.load(any_store, "later_usage"):
        for days in demand.HORIZONS:
            if u["date_used"] < AS_OF + timedelta(days=days):
                used[u["res_id"], days] += u["quantity_used"]
    by_key = {(r.res_id, r.horizon_days): r for r in got}
    assert len(by_key) == len(got) == 2 * len(brute.load(any_store, "resources"))
    assert all(r.actual == used[k] and 0 <= r.p50 <= r.p90 <= r.p95 for k, r in by_key.items())
    assert all(by_key[i, 7][q] <= by_key[i, 30][q] for i, days in by_key if days == 7 for q in demand.QUANTILES)
    losses = spark.read.parquet(f"{scratch}/forecast_losses").collect()
    assert len(losses) == 6 and sum(r.loss for r in losses) < sum(r.normal_loss for r in losses)


def test_allocation_equals_exhaustive_search(spark):
    rng = random.Random(5)
    orders, limits, best = [], [], {}
    for supplier in range(12):
        wanted = [(rng.randint(-1, 5), rng.randint(1, 6), rng.randint(1, 9)) for _ in range(3)]
        limit = rng.randint(0, 90)
        limits.append((supplier, Decimal(limit)))
        orders += [(supplier * 10 + i, supplier, Decimal(s), Decimal(q), Decimal(p)) for i, (s, q, p) in enumerate(wanted)]
        # The split that leaves the worst-off resource best stocked, among all affordable ones.
        best[supplier] = max(min((max(s, 0) + g) * 10000 // (max(s, 0) + q) for g, (s, q, _) in zip(split, wanted))
                             for split in product(*(range(q + 1) for _, q, _ in wanted))
                             if sum(g * p for g, (_, _, p) in zip(split, wanted)) <= limit)
    # Without a price or a limit, orders stay whole.
    orders += [(900, 0, Decimal(0), Decimal(7), None), (901, 77, Decimal(0), Decimal(7), Decimal(5)), (902, None, Decimal(0), Decimal(7), Decimal(5))]
    got = allocation.constrained_reorders(
        spark.createDataFrame(orders, "res_id long, supplier_id long, stock_level decimal(10,2), quantity decimal(10,2), unit_price decimal(10,2)"),
        spark.createDataFrame(limits, "supplier_id long, value_limit decimal(31,4)")).collect()
    assert {r.supplier_id: round(r.coverage * 10000) for r in got if r.res_id < 900} == best
    spent = defaultdict(Decimal)
    for r in got:
        if r.res_id < 900:
            spent[r.supplier_id] += r.cost
            assert 0 <= r.granted <= r.quantity and r.granted % 1 == 0
    assert all(spent[s] <= limit for s, limit in limits)
    assert all(r.granted == 7 for r in got if r.res_id >= 900) and len(got) == len(orders)


def test_constrained_orders_stay_within_limits(spark, any_store, scratch):
    got = runs.supplier_constrained_reorders(spark, any_store, out_dir=scratch).collect()
    spent = defaultdict(Decimal)
    for r in got:
        spent[r.supplier_id] += r.cost or 0
    assert got and all(r.value_limit is None or spent[r.supplier_id] <= r.value_limit for r in got)


def cheapest(y, shortest, price):
    """Least cost over all ways to cut a short series."""
    def cost(lo, hi):
        part = y[lo:hi]
        mean = sum(part) / len(part)
        return sum((v - mean) ** 2 for v in part)

    best = {0: 0.0}
    for end in range(shortest, len(y) + 1):
        best[end] = min(best[lo] + cost(lo, end) + (price if lo else 0) for lo in best if lo == 0 or end - lo >= shortest)
    return best[len(y)]


def test_change_points(spark, any_store):
    got = {r.res_id: r for r in operations.consumption_change_points(spark, any_store).collect()}
    first, known = date(2025, 9, 1), {r["res_id"] for r in brute.load(any_store, "resources")}
    series = defaultdict(lambda: [0.0] * 122)
    for u in brute.once(brute.load(any_store, "usage_log"), "log_id"):
        day = (u["date_used"].date() - first).days
        if u["res_id"] in known and 0 <= day < 122 and 0 < u["quantity_used"] != FILLER:
            series[u["res_id"]][day] += float(u["quantity_used"])
    assert got.keys() == series.keys()
    for res_id, used in list(series.items())[:40]:
        y = [math.log1p(q) for q in used]
        mean, r = sum(y) / 122, got[res_id]
        price = 3 * math.log(122) * sum((v - mean) ** 2 for v in y) / 122
        assert r.cost == pytest.approx(cheapest(y, 7, price))
        cuts = [0, *((d - first).days for d in r.change_days), 122]
        assert min(b - a for a, b in zip(cuts, cuts[1:])) >= 7
        assert r.levels == pytest.approx([sum(used[a:b]) / (b - a) for a, b in zip(cuts, cuts[1:])])


def test_planted_shifts_are_found():
    values = np.ones((3, 40))
    values[0, 15:] = 5
    values[1, 10:25] = 0
    values += np.random.default_rng(1).normal(0, 0.05, values.shape) * [[1], [1], [0]]
    assert change_points.segment(values)[0] == [[15], [10, 25], []]
    assert change_points.segment(values[:, 9:22])[0] == [[], [], []]


def test_bursts_and_alarms_after_shuffled_arrival_and_restart(spark, any_store, scratch):
    for name, job in (("row_changes", watches.denied_change_bursts), ("status_changes", watches.late_delivery_alarms)):
        rows, source, out = read_table(spark, any_store, name), f"{scratch}/{name}", f"{scratch}/{name}-out"
        parts = rows.randomSplit([1.0, 1.0, 1.0], 3)
        parts[2].coalesce(1).write.mode("append").parquet(source)
        job(spark, any_store, out_dir=out, source=source)
        for part in (parts[0], parts[2], parts[1]):  # one part arrives twice
            part.coalesce(1).write.mode("append").parquet(source)
        found = job(spark, any_store, out_dir=out, source=source, files_at_a_time=1)
        want = bursts(any_store, spark) if name == "row_changes" else alarms(any_store)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str) and want
    told = watches.notices(spark, f"{scratch}/status_changes-out").select("order_id").collect()
    assert len(set(told)) == len(told) and {r.order_id for r in found.collect()} <= {r.order_id for r in told}


def bursts(store, spark):
    denied = {r.change_id for r in operations.gate_changes(spark, store).where("verdict = 'DENIED'").collect()}
    runs_of, open_run = [], {}
    for c in sorted(brute.once(brute.load(store, "row_changes"), "change_id"), key=lambda c: (c["change_ts"], c["change_id"])):
        if c["change_id"] in denied:
            run = open_run.get(c["user_name"])
            if not run or c["change_ts"] - run[-1]["change_ts"] >= timedelta(minutes=30):
                run = open_run[c["user_name"]] = []
                runs_of.append(run)
            run.append(c)
    return [(r[0]["user_name"], r[0]["change_ts"], r[-1]["change_ts"], len(r), len({c["record_id"] for c in r}),
             len({c["machine_name"] for c in r} - {None})) for r in runs_of if len(r) > 1]


def alarms(store):
    moves = defaultdict(list)
    for m in sorted(brute.once(brute.load(store, "status_changes"), "change_id"), key=lambda m: (m["changed_at"], m["change_id"])):
        moves[m["order_id"]].append(m)
    found = []
    for o in brute.load(store, "reorders"):
        status, due, at_due, closing = o["status"], o["expected_delivery"], None, (None, None)
        if due is None or due >= AS_OF:
            continue
        for m in moves[o["order_id"]]:
            if m["changed_at"] > due and at_due is None:
                at_due = status
            if status not in brute.TERMINAL and m["new_status"] in brute.STATUSES:
                status = m["new_status"]
                if due < m["changed_at"] <= AS_OF and status in brute.TERMINAL:
                    closing = (status, m["changed_at"])
        at_due = at_due or status
        if at_due in brute.ACTIVE:
            found.append((o["order_id"], o["res_id"], due, at_due, *closing))
    return found
