"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from stockwright.plans import operations, read_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def usage_scans(p: str) -> int:
    return len(re.findall(r"FileScan parquet \[[^\]]*\].*?usage_log\.parquet", p))


@pytest.mark.parametrize("job", [read_path.low_stock_report, read_path.resource_forecast])
def test_one_scan_of_usage_with_the_window_pushed_down(spark, store, job):
    p = plan(job(spark, store))
    assert usage_scans(p) == 1, p
    assert "GreaterThanOrEqual(date_used," in p


PYTHON = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
          "FlatMapGroupsInPandas", "FlatMapGroupsInArrow")
# Jobs with an ordered fold or a search over days, which built-in functions can't express.
FOLDS = {"post_usage", "replenishment_replay", "consumption_change_points", "reorder_policy_simulation"}
# Its only window without a key runs over the totals of cost blocks, a few hundred rows.
OVER_TOTALS = {"inventory_cost_classes"}


def _global_windows(node) -> int:
    """Windows without partition columns in a logical plan: each would run in a single task."""
    children = node.children()
    below = sum(_global_windows(children.apply(i)) for i in range(children.size()))
    return below + (node.nodeName() == "Window" and node.partitionSpec().isEmpty())


def _jobs():
    for mod in (read_path, operations):
        for name in dir(mod):
            f = getattr(mod, name)
            if (callable(f) and not name.startswith("_")
                    and getattr(f, "__module__", "") == mod.__name__):
                yield name, f


@pytest.mark.parametrize("name,job", sorted(_jobs()))
def test_python_only_in_the_ordered_folds_and_windows_partitioned(spark, store, name, job):
    p = plan(job(spark, store))
    has_python = any(op in p for op in PYTHON)
    assert has_python == (name in FOLDS), name
    assert _global_windows(job(spark, store)._jdf.queryExecution().optimizedPlan()) == (name in OVER_TOTALS), name
