"""Reorder lifecycle, calendar policy, audit shapes, merges and integrity rules."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.operators import audit, changes, ledger, policy, quality, reorders

from .builders import req, res, table, use

AS_OF = "2026-01-01 00:00:00"


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_request_reorders_guards(spark):
    r = table(spark, "resources", [res(1, 10, 10), res(2, 5, 10), res(3, 1, 10)])
    o = table(spark, "reorders", [dict(order_id=1, res_id=3, status="Ordered", quantity=1,
                                       order_date=AS_OF)])
    u = table(spark, "usage_log", [use(1, 2, "2025-12-20 00:00:00", 1)])
    rr = table(spark, "reorder_requests", [
        dict(request_id=1, res_id=1, requested_at="2025-12-01 00:00:00"),
        dict(request_id=2, res_id=2, requested_at="2025-12-02 00:00:00", approved_by="A"),
        dict(request_id=3, res_id=2, requested_at="2025-12-03 00:00:00"),
        dict(request_id=4, res_id=3, requested_at="2025-12-01 00:00:00"),
        dict(request_id=5, res_id=8, requested_at="2025-12-01 00:00:00")])
    out = by_key(reorders.request_reorders(rr, r, o, u, AS_OF), "request_id")
    assert out[1]["reason"] == "NOT_BELOW_THRESHOLD"
    assert out[2]["outcome"] == "CREATED" and out[2]["quantity"] == 37  # max(37, 20)
    assert str(out[2]["expected_delivery"]) == "2025-12-09 00:00:00"
    assert out[3]["reason"] == "ACTIVE_REORDER_EXISTS"
    assert out[4]["reason"] == "ACTIVE_REORDER_EXISTS"
    assert out[5]["reason"] == "UNKNOWN_RESOURCE"


def test_status_machine_stamps_and_single_credit(spark):
    o = table(spark, "reorders", [dict(order_id=1, res_id=1, status="Pending", quantity=5,
                                       order_date=AS_OF),
                                  dict(order_id=2, res_id=1, status="Delivered", quantity=9,
                                       order_date=AS_OF)])
    sc = table(spark, "status_changes", [
        dict(change_id=1, order_id=1, changed_at="2025-12-01 00:00:00", new_status="Approved",
             updated_by="A"),
        dict(change_id=2, order_id=1, changed_at="2025-12-02 00:00:00", new_status="approved",
             updated_by="X"),
        dict(change_id=3, order_id=1, changed_at="2025-12-03 00:00:00", new_status="Approved",
             updated_by="B"),
        dict(change_id=4, order_id=1, changed_at="2025-12-04 00:00:00", new_status="Delivered"),
        dict(change_id=5, order_id=1, changed_at="2025-12-05 00:00:00", new_status="Delivered"),
        dict(change_id=6, order_id=2, changed_at="2025-12-01 00:00:00", new_status="Pending"),
        dict(change_id=7, order_id=77, changed_at="2025-12-01 00:00:00", new_status="Pending")])
    c = reorders.classify_status_changes(sc, o)
    outcomes = by_key(reorders.status_change_outcomes(c), "change_id")
    assert [outcomes[i]["reason"] for i in range(1, 8)] == [
        None, "INVALID_STATUS", None, None, "TERMINAL_STATUS", "TERMINAL_STATUS",
        "UNKNOWN_ORDER"]
    assert (outcomes[4]["status_before"], outcomes[4]["status_after"]) == ("Approved", "Delivered")
    assert outcomes[7]["status_before"] is None
    book = by_key(reorders.apply_status_changes(sc, o), "order_id")
    assert book[1]["status"] == "Delivered" and book[1]["approved_by"] == "A"
    assert str(book[1]["approval_date"]) == "2025-12-01 00:00:00"
    assert str(book[1]["actual_delivery"]) == "2025-12-04 00:00:00"
    assert book[1]["rejected_changes"] == 2 and book[2]["rejected_changes"] == 1
    r = table(spark, "resources", [res(1, 10, 2)])
    credit = by_key(reorders.credit_deliveries(sc, o, r), "res_id")
    assert credit[1]["stock_level"] == 15


def _img(stock, thr, name="n"):
    return dict(stock_level=stock, threshold=thr, name=name)


def test_threshold_crossing_fires_on_the_edge(spark):
    balances = [12, 10, 9, 8]
    rows = [dict(change_id=i, change_ts=f"2025-12-0{i} 00:00:00", table_name="RESOURCES",
                 operation_type="UPDATE", record_id=1, user_name="u",
                 before=_img(balances[i - 1], 10), after=_img(balances[i], 10))
            for i in range(1, 4)]
    ch = table(spark, "row_changes", rows)
    got = reorders.threshold_crossings(ch).collect()
    assert [(r["old_stock"], r["new_stock"]) for r in got] == [(10, 9)]


def test_calendar_restrictions_and_codes(spark):
    h = table(spark, "holidays", [dict(holiday_id=1, holiday_date="2024-01-01", holiday_name="a"),
                                  dict(holiday_id=2, holiday_date="2024-01-13", holiday_name="b"),
                                  dict(holiday_id=3, holiday_date="2023-01-21", holiday_name="c",
                                       is_recurring="Y")])
    days = ["2024-01-01", "2024-01-02", "2024-01-13", "2024-01-21"]
    ops = ["INSERT", "UPDATE", "DELETE", "UPDATE"]
    ch = table(spark, "row_changes", [
        dict(change_id=i, change_ts=f"{d} 10:00:00", table_name="RESOURCES", operation_type=op,
             record_id=i, user_name="u", after=dict(name="x"), before=dict(name="y"))
        for i, (d, op) in enumerate(zip(days, ops))])
    g = by_key(policy.gate_changes(ch, h), "change_id")
    assert [g[i]["restriction"] for i in range(4)] == [
        "HOLIDAY_RESTRICTION", "WEEKDAY_RESTRICTION", "HOLIDAY_RESTRICTION", None]
    assert [g[i]["error_code"] for i in range(4)] == [-20902, -20903, -20906, None]
    assert [g[i]["verdict"] for i in range(4)] == ["DENIED", "DENIED", "DENIED", "ALLOWED"]
    v = by_key(policy.violation_log(ch, h), "change_id")
    assert v[0]["violation_details"] == "Attempted to insert resource: x (ID would be: 0)"
    assert v[2]["violation_details"] == "Attempted to delete resource ID: 2 (y)"


def test_audit_json_is_valid_and_keeps_nulls(spark):
    h = table(spark, "holidays", [dict(holiday_id=1, holiday_date="2020-01-01", holiday_name="a")])
    # made-up change rows for the test; the name carries a quote that must be escaped
    ch = table(spark, "row_changes", [
        dict(change_id=1, change_ts="2024-01-20 10:00:00", table_name="RESOURCES",
             operation_type="UPDATE", record_id=5, user_name="u",
             before=dict(name='say "hi"', stock_level=1, threshold=2),
             after=dict(name="ok", stock_level=None, threshold=2, unit_price="1.50")),
        dict(change_id=2, change_ts="2024-01-20 10:00:00", table_name="REORDERS",
             operation_type="INSERT", record_id=9, user_name="u",
             after=dict(res_id=3, quantity=250)),
        dict(change_id=3, change_ts="2024-01-20 10:00:00", table_name="USAGE_LOG",
             operation_type="DELETE", record_id=4, user_name="u",
             before=dict(res_id=3, date_used="2024-01-19 08:30:00", quantity_used="2.50"))])
    judged = policy.judge_changes(policy.distinct_changes(ch), h)
    rows = by_key(audit.change_audit_rows(judged), "change_id")
    old = json.loads(rows[1]["old_values"])
    new = json.loads(rows[1]["new_values"])
    assert old == {"name": 'say "hi"', "stock_level": 1, "threshold": 2, "unit_price": None}
    assert new["stock_level"] is None and new["unit_price"] == 1.5
    assert rows[2]["error_message"] == "New reorder for resource ID 3, quantity: 250.00"
    assert json.loads(rows[3]["old_values"])["date_used"] == "2024-01-19 08:30:00"
    assert rows[3]["new_values"] is None


def test_merge_is_idempotent_and_deletes(spark):
    r = table(spark, "resources", [res(1, 10, 2, category="c"), res(2, 5, 1)])
    ch = table(spark, "row_changes", [
        dict(change_id=1, change_ts="2024-01-20 10:00:00", table_name="RESOURCES",
             operation_type="UPDATE", record_id=1, user_name="u",
             after=dict(name="new", stock_level=3, threshold=2)),
        dict(change_id=2, change_ts="2024-01-21 10:00:00", table_name="RESOURCES",
             operation_type="DELETE", record_id=2, user_name="u"),
        dict(change_id=3, change_ts="2024-01-21 10:00:00", table_name="RESOURCES",
             operation_type="INSERT", record_id=3, user_name="u",
             after=dict(name="three", stock_level=1, threshold=1))])
    once = changes.apply_changes(r, ch)
    twice = changes.apply_changes(once, ch)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = by_key(once, "res_id")
    assert set(got) == {1, 3} and got[1]["name"] == "new" and got[1]["category"] == "c"


def test_constraints_find_each_planted_violation(spark):
    s = table(spark, "suppliers", [dict(supplier_id=1, name="s", contact="c"),
                                   dict(supplier_id=1, name="s" * 51, contact=None)])
    r = table(spark, "resources", [res(1, -1, 0, supplier_id=7, name="dup"),
                                   res(2, 1, 1, supplier_id=None, name="dup")])
    u = table(spark, "usage_log", [use(1, 5, "2024-01-01 00:00:00", 0)])
    o = table(spark, "reorders", [dict(order_id=1, res_id=1, status="Shipped", quantity=1,
                                       order_date="2024-01-01 00:00:00")])
    got = {tuple(x) for x in quality.check_constraints(s, r, u, o).collect()}
    for want in [("suppliers", "1", "DUPLICATE_KEY"), ("suppliers", "1", "TOO_LONG_NAME"),
                 ("suppliers", "1", "NOT_NULL_CONTACT"), ("resources", "1", "CHECK_STOCK"),
                 ("resources", "1", "CHECK_THRESHOLD"), ("resources", "1", "FK_SUPPLIER"),
                 ("resources", "2", "NOT_NULL_SUPPLIER_ID"), ("resources", "2", "UNIQUE_NAME"),
                 ("usage_log", "1", "CHECK_QUANTITY"), ("usage_log", "1", "FK_RESOURCE"),
                 ("reorders", "1", "CHECK_STATUS")]:
        assert want in got, want


def brute_force_post(opening: dict, requests: list[tuple]):
    """Brute-force posting, one request at a time in (time, id) order."""
    bal = dict(opening)
    out = {}
    for ts, rid, res_id, q in sorted(requests):
        if res_id not in bal:
            out[rid] = ("UNKNOWN_RESOURCE", None)
        elif q is None or q <= 0:
            out[rid] = ("INVALID_QUANTITY", bal[res_id])
        elif q > bal[res_id]:
            out[rid] = ("INSUFFICIENT_STOCK", bal[res_id])
        else:
            bal[res_id] -= q
            out[rid] = (None, bal[res_id])
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 5),
                          st.one_of(st.none(), st.integers(-2, 9))), min_size=1, max_size=40),
       st.integers(1, 8))
def test_checked_posting_equals_brute_force(spark, reqs, parts):
    opening = {1: 10, 2: 0, 3: 25, 4: 1000}
    # spread over five days so that requests fall into several day blocks
    rows = [(f"2025-12-{1 + ts // 9:02d} 00:{ts % 9:02d}:00", i, res_id, q)
            for i, (ts, res_id, q) in enumerate(reqs)]
    r = table(spark, "resources", [res(k, v, 3) for k, v in opening.items()])
    rq = table(spark, "usage_requests", [req(i, res_id, ts, q) for ts, i, res_id, q in rows])
    random.shuffle(rows)
    want = brute_force_post(opening, [(ts, i, res_id, q) for ts, i, res_id, q in rows])
    detail = ledger.post_usage_detail(rq, r, partitions=parts)
    got = {x["request_id"]: (x["reason"], None if x["balance_after"] is None
                             else int(x["balance_after"])) for x in detail.collect()}
    assert got == want
    closing = {x["res_id"]: int(x["stock_level"])
               for x in ledger.apply_postings(detail, r).snapshot.collect()}
    for k, v in opening.items():
        accepted = sum(q for ts, i, res_id, q in rows if res_id == k and want[i][0] is None)
        assert closing[k] == v - accepted >= min(0, v)
