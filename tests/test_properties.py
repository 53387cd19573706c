"""Randomized stores: replay and capped posting equal their one-at-a-time versions."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.operators import ledger, replay

from . import brute
from .builders import table

AS_OF = datetime(2026, 1, 1)
START = datetime(2025, 12, 1)
STATUSES = ["Pending", "Approved", "Ordered", "Delivered", "Cancelled", "Shipped"]


def at(hours):
    return (START + timedelta(hours=hours)).isoformat(sep=" ")


qty = st.one_of(st.none(), st.integers(-1, 15))
hour = st.integers(0, 4 * 24)

stores = st.fixed_dictionaries({
    "resources": st.lists(st.tuples(st.integers(0, 40), st.integers(1, 10)), min_size=3,
                          max_size=3),
    "orders": st.lists(st.tuples(st.integers(1, 3), st.sampled_from(STATUSES[:5]),
                                 st.integers(1, 20)), max_size=4),
    "requests": st.lists(st.tuples(st.integers(1, 4), hour, qty), max_size=25),
    "deliveries": st.lists(st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=3),
                                     st.integers(-1, 12), st.one_of(st.none(), hour),
                                     st.booleans()), max_size=4),
    "changes": st.lists(st.tuples(st.integers(1, 5), hour, st.sampled_from(STATUSES)),
                        max_size=8),
})


def build(spark, g):
    res = [dict(res_id=i + 1, name=f"r{i}", stock_level=s, threshold=t)
           for i, (s, t) in enumerate(g["resources"])]
    orders = [dict(order_id=i + 1, res_id=r, status=s, quantity=q, order_date=at(0))
              for i, (r, s, q) in enumerate(g["orders"])]
    reqs = [dict(request_id=i + 1, res_id=r, requested_at=at(h), quantity_used=q)
            for i, (r, h, q) in enumerate(g["requests"])]
    dels = []
    for i, (ids, q, h, short) in enumerate(g["deliveries"]):
        qs = [q] * len(ids) if not short else [q] * (len(ids) - 1)
        dels.append(dict(batch_id=i + 1, res_ids=ids, quantities=qs,
                         delivery_date=None if h is None else at(h)))
    chs = [dict(change_id=i + 1, order_id=o, changed_at=at(h), new_status=s)
           for i, (o, h, s) in enumerate(g["changes"])]
    dfs = {"resources": table(spark, "resources", res), "reorders": table(spark, "reorders", orders),
           "usage_requests": table(spark, "usage_requests", reqs),
           "deliveries": table(spark, "deliveries", dels),
           "status_changes": table(spark, "status_changes", chs)}
    rows = {k: [r.asDict(recursive=True) for r in v.collect()] for k, v in dfs.items()}
    return dfs, rows


@settings(max_examples=8, deadline=None)
@given(stores)
def test_replay_equals_one_event_at_a_time(spark, g):
    dfs, rows = build(spark, g)
    got = {r["res_id"]: (r["closing_stock"], r["used"], r["received"], r["auto_orders"])
           for r in replay.replenishment_replay(dfs["resources"], dfs["reorders"],
                                                dfs["usage_requests"], dfs["status_changes"],
                                                dfs["deliveries"], AS_OF).collect()}
    assert got == brute.replay_summary(rows, AS_OF)


@settings(max_examples=6, deadline=None)
@given(stores)
def test_capped_posting_equals_one_request_at_a_time(spark, g):
    dfs, rows = build(spark, g)
    got = {r["request_id"]: (r["quantity_filled"], r["balance_after"])
           for r in ledger.post_usage_capped(dfs["usage_requests"], dfs["resources"]).collect()}
    want = brute.post_usage_capped(rows["usage_requests"], rows["resources"])
    assert got == want
    assert all(b >= 0 for _, b in got.values())
