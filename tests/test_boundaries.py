"""Boundary cases of the forecast, report, window and ledger rules."""

from __future__ import annotations

from decimal import Decimal

from stockwright.functions.timefn import months_before
from stockwright.operators import forecast, ledger, reports, windows

from .builders import req, res, table, use

AS_OF = "2026-01-01 00:00:00"


def by_key(df, key="res_id"):
    return {r[key]: r for r in df.collect()}


def test_rate_is_per_row_and_days_are_exact(spark):
    r = table(spark, "resources", [res(1, 100, 10), res(2, 20, 5), res(3, 50, 10)])
    u = table(spark, "usage_log", [
        use(1, 1, "2025-12-20 08:00:00", 10), use(2, 1, "2025-12-20 09:00:00", 30),
        use(3, 2, "2025-12-21 08:00:00", 6), use(4, 2, "2025-12-22 08:00:00", 7),
        use(5, 2, "2025-12-23 08:00:00", 7),
        use(5, 2, "2025-12-23 08:00:00", 7),   # an exact copy counts once
        use(6, 2, "2025-11-01 08:00:00", 99),  # outside the 30-day window
    ])
    rate = by_key(forecast.usage_rate(r, u, AS_OF))
    assert rate[1]["rate"] == 20.0 and rate[1]["usage_rows"] == 2
    assert rate[3]["rate"] == 0.0 and rate[3]["usage_total"] == Decimal("0.00")
    days = by_key(forecast.days_until_stockout(r, u, AS_OF))
    assert days[2]["days"] == 3          # 20 / (20/3) exactly, not 2
    assert days[3]["days"] is None       # no usage


def test_reorder_quantity_rounds_half_up_and_floors_at_twice_threshold(spark):
    r = table(spark, "resources", [res(1, 5, 1), res(2, 5, 10)])
    u = table(spark, "usage_log", [use(1, 1, "2025-12-30 00:00:00", "0.5")])
    q = by_key(forecast.reorder_quantity(r, u, AS_OF))
    assert q[1]["reorder_qty"] == 19     # 37 * 0.5 = 18.5 rounds up
    assert q[2]["reorder_qty"] == 20     # no usage: twice the threshold


def test_validate_stock_verdicts(spark):
    r = table(spark, "resources", [res(7, 45, 10)])
    rq = table(spark, "usage_requests", [
        req(1, 7, AS_OF, 35), req(2, 7, AS_OF, 36), req(3, 7, AS_OF, 45), req(4, 7, AS_OF, 46),
        req(5, 99, AS_OF, 1), req(6, 7, AS_OF, None)])
    v = by_key(forecast.validate_stock(rq, r), "request_id")
    assert [v[i]["verdict"] for i in range(1, 7)] == [
        "SUFFICIENT_STOCK", "WARNING", "WARNING", "INSUFFICIENT_STOCK", "ERROR",
        "SUFFICIENT_STOCK"]
    assert v[5]["stock_level"] is None and v[5]["name"] is None


def test_consumption_trend_band_and_midpoint(spark):
    r = table(spark, "resources", [res(i, 100, 10) for i in range(1, 6)])
    early, mid, late = "2025-12-05 00:00:00", "2025-12-17 00:00:00", "2025-12-25 00:00:00"
    u = table(spark, "usage_log", [
        use(1, 1, early, 100), use(2, 1, late, 110),              # +10.0 exactly: stable
        use(3, 2, early, 100), use(4, 2, late, "110.04"),         # +10.04: increasing
        use(5, 3, early, 100),                                    # empty recent half
        use(6, 4, mid, 50),                                       # midpoint: both halves
        use(7, 5, late, 10),                                      # no earlier data
    ])
    t = by_key(forecast.consumption_trend(r, u, AS_OF))
    assert (t[1]["trend"], t[1]["change_pct"]) == ("STABLE", 10.0)
    assert (t[2]["trend"], t[2]["change_pct"]) == ("INCREASING", 10.0)
    assert (t[3]["trend"], t[3]["change_pct"]) == ("DECREASING", -100.0)
    assert (t[4]["trend"], t[4]["change_pct"]) == ("STABLE", 0.0)
    assert (t[5]["trend"], t[5]["change_pct"]) == ("INSUFFICIENT_DATA", None)


def test_low_stock_report_actions(spark):
    rows = [res(i, 10, 100) for i in range(1, 6)]
    r = table(spark, "resources", rows)
    s = table(spark, "suppliers", [dict(supplier_id=1, name="S1", contact="c")])
    # stock 10, one usage row each: days = 10 / q
    qs = {1: "1.6", 2: "1.4", 3: "0.75", 4: "0.7"}  # days 6, 7, 13, 14
    u = table(spark, "usage_log", [use(i, i, "2025-12-30 00:00:00", q) for i, q in qs.items()])
    rep = by_key(reports.low_stock_report(r, s, u, AS_OF))
    assert [rep[i]["days_until_stockout"] for i in range(1, 6)] == [6, 7, 13, 14, None]
    assert [rep[i]["action"] for i in range(1, 6)] == [
        "URGENT_REORDER", "SCHEDULE_REORDER", "SCHEDULE_REORDER", None, None]


def test_trailing_month_start():
    assert str(months_before("2024-04-30 12:00:00")) == "2024-03-31 12:00:00"
    assert str(months_before("2024-03-31 08:00:00")) == "2024-02-29 08:00:00"
    assert str(months_before("2024-03-15 08:00:00")) == "2024-02-15 08:00:00"
    assert str(months_before("2026-01-01 00:00:00")) == "2025-12-01 00:00:00"


def test_running_total_range_peers_and_daily_rank_gaps(spark):
    t = "2025-12-30 10:00:00"
    u = table(spark, "usage_log", [use(1, 1, t, 5), use(2, 1, t, 7),
                                   use(3, 1, "2025-12-30 11:00:00", 1),
                                   use(4, 1, "2025-12-31 11:00:00", 2),
                                   use(5, 2, t, 9), use(6, 3, t, 9), use(7, 4, t, 4)])
    rt = by_key(windows.running_total(u, AS_OF), "log_id")
    assert [rt[i]["running_total"] for i in (1, 2, 3, 4)] == [12, 12, 13, 15]
    dr = by_key(windows.daily_rank(u, AS_OF), "log_id")
    # same day: 9, 9, 7, 5, 4, 1 rank 1, 1, 3, 4, 5, 6
    assert [dr[i]["daily_rank"] for i in (5, 6, 2, 1, 7, 3)] == [1, 1, 3, 4, 5, 6]
    ma = by_key(windows.moving_avg(u, AS_OF), "log_id")
    assert abs(ma[4]["moving_avg"] - (7 + 1 + 2) / 3) < 1e-9


def test_postings_checked_unchecked_capped(spark):
    r = table(spark, "resources", [res(1, 10, 2)])
    rq = table(spark, "usage_requests", [
        req(1, 1, "2025-12-01 08:00:00", 6), req(2, 1, "2025-12-01 09:00:00", 7),
        req(3, 1, "2025-12-02 08:00:00", 3), req(3, 1, "2025-12-02 08:00:00", 3),
        req(4, 9, "2025-12-02 08:00:00", 1), req(5, 1, "2025-12-03 08:00:00", 0)])
    p = by_key(ledger.post_usage(rq, r), "request_id")
    assert [p[i]["outcome"] for i in (1, 2, 3)] == ["ACCEPTED", "REJECTED", "ACCEPTED"]
    assert p[2]["reason"] == "INSUFFICIENT_STOCK" and p[3]["balance_after"] == 1
    assert p[3]["below_threshold"] is True
    assert p[4]["reason"] == "UNKNOWN_RESOURCE" and p[4]["balance_after"] is None
    assert p[5]["reason"] == "INVALID_QUANTITY" and p[5]["balance_after"] == 1
    un = by_key(ledger.post_usage_unchecked(rq, r))
    assert un[1]["stock_level"] == -6
    cap = by_key(ledger.post_usage_capped(rq, r), "request_id")
    assert {k: v["quantity_filled"] for k, v in cap.items()} == {1: 6, 2: 4}
    assert cap[2]["balance_after"] == 0


def test_bulk_delivery_adds_repeats_and_rejects_mismatch(spark):
    r = table(spark, "resources", [res(1, 10, 2), res(2, 10, 2)])
    d = table(spark, "deliveries", [
        dict(batch_id=1, res_ids=[1, 1], quantities=[2, 3]),
        dict(batch_id=2, res_ids=[1, 2], quantities=[2]),
        dict(batch_id=3, res_ids=[], quantities=[]),
        dict(batch_id=4, res_ids=None, quantities=None),
        dict(batch_id=5, res_ids=[2, 99, 2], quantities=[1, 1, None])])
    full = ledger.bulk_delivery_full(d, r, AS_OF)
    b = by_key(full.batches, "batch_id")
    assert (b[1]["outcome"], b[1]["success_count"], b[1]["failure_count"]) == ("ACCEPTED", 2, 0)
    assert (b[2]["outcome"], b[2]["reason"]) == ("REJECTED", "LENGTH_MISMATCH")
    assert (b[3]["outcome"], b[3]["success_count"], b[3]["failure_count"]) == ("ACCEPTED", 0, 0)
    assert b[4]["outcome"] == "REJECTED"
    assert (b[5]["success_count"], b[5]["failure_count"]) == (1, 2)
    snap = by_key(full.snapshot)
    assert snap[1]["stock_level"] == 15 and snap[2]["stock_level"] == 11


def test_moving_avg_reaches_across_day_blocks(spark):
    u = table(spark, "usage_log", [
        use(1, 1, "2025-12-26 08:00:00", 10), use(2, 1, "2025-12-26 09:00:00", 20),
        use(3, 1, "2025-12-27 08:00:00", 30),
        use(4, 1, "2025-12-28 08:00:00", 40), use(5, 1, "2025-12-28 09:00:00", 50),
        use(6, 2, "2025-12-28 09:00:00", 7)])
    ma = by_key(windows.moving_avg(u, AS_OF), "log_id")
    assert [ma[i]["moving_avg"] for i in range(1, 7)] == [10.0, 15.0, 20.0, 30.0, 40.0, 7.0]


def test_validate_stock_takes_a_stock_check_table(spark):
    r = table(spark, "resources", [res(7, 45, 10)])
    checks = spark.createDataFrame([(1, 7, Decimal("36.00")), (2, 8, Decimal("1.00"))],
                                   "request_id long, res_id long, quantity_needed decimal(10,2)")
    v = by_key(forecast.validate_stock(checks, r, "quantity_needed"), "request_id")
    assert (v[1]["verdict"], v[2]["verdict"]) == ("WARNING", "ERROR")
