"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from stockwright import cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = set(capsys.readouterr().out.split())
    assert {"low_stock_report", "post_usage", "usage_posting_run", "stream_stock_monitor",
            "replenishment_replay"} <= names


def test_run_writes_the_result(spark, store, scratch):
    out = os.path.join(scratch, "report")
    assert cli.main(["run", "low_stock_brief", store, "--out", out, "--param", "pct=50"]) == 0
    assert spark.read.parquet(out).count() > 0
