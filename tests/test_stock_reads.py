"""Stock, count and cost reports against the same results worked out row by row in Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from stockwright.plans import operations, read_path
from stockwright.sources.store import Store


def test_stock_status_and_headroom(spark, store):
    s = Store(spark, store)
    suppliers = {r.supplier_id: r.name for r in s.suppliers.collect()}
    rows = s.resources.collect()
    found = {r.res_id: r for r in read_path.stock_status(spark, store).collect()}
    for r in rows:
        label = ("BELOW THRESHOLD" if r.stock_level < r.threshold
                 else "LOW" if 2 * r.stock_level < 3 * r.threshold else "OK")
        assert (found[r.res_id].stock_status, found[r.res_id].supplier_name) == (label, suppliers.get(r.supplier_id))
    want = sorted((r.stock_level - r.threshold, r.res_id) for r in rows)
    assert [(r.headroom, r.res_id) for r in read_path.stock_headroom(spark, store).collect()] == want


def test_table_counts(spark, store):
    found = {r.table_name: r.record_count for r in read_path.table_counts(spark, store).collect()}
    assert found["Usage Log"] == Store(spark, store).usage_log.count() and len(found) == 7


def test_consumption_cost(spark, store):
    s = Store(spark, store)
    resources = {r.res_id: r for r in s.resources.collect()}
    want = defaultdict(lambda: [0, Decimal(0), 0])
    for u in {r.log_id: r for r in s.usage_log.collect()}.values():
        r = resources.get(u.res_id)
        cell = want[u.date_used.date().replace(day=1), r and r.category, (u.department or "").strip(" ").lower() or None]
        price = r.unit_price if r else None
        cell[0] += 1
        if price and price > 0 and 0 < u.quantity_used != Decimal("99999999.99"):
            cell[1] += price * u.quantity_used
        else:
            cell[2] += 1
    found = operations.consumption_cost_report(spark, store).collect()
    assert {(r.month, r.category, r.department): [r.usage_rows, r.cost, r.uncosted_rows] for r in found} == want
