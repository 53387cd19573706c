"""Audit proofs against a hash tree built row by row."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stockwright.operators import proofs
from stockwright.plans import runs
from stockwright.sources.store import read_table

from . import brute


def leaf(row):
    def written(v):
        if v is None:
            return "-"
        text = str((v - datetime(1970, 1, 1)) // timedelta(microseconds=1)) if isinstance(v, datetime) else str(v)
        return f"{len(text.encode())}:{text}"
    return hashlib.sha256(b"\0" + "".join(map(written, row.values())).encode()).digest()


def root(level):
    while len(level) > 1:
        level = [hashlib.sha256(b"\1" + b"".join(level[i:i + 2])).digest() if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0].hex()


@pytest.mark.parametrize("levels", [2, 12])
def test_every_proof_leads_to_its_root(spark, data_root, levels):
    store = os.path.join(data_root, "odd")
    days = defaultdict(list)
    for row in sorted(brute.load(store, "audit_log"), key=lambda r: r["audit_id"]):
        days[row["operation_date"].date()].append((row["audit_id"], leaf(row)))
    got = {r.audit_id: r for r in proofs.audit_proofs(read_table(spark, store, "audit_log"), levels).collect()}
    assert len(got) == sum(map(len, days.values()))
    for day, rows in days.items():
        want = root([h for _, h in rows])
        for i, (audit_id, h) in enumerate(rows):
            r = got[audit_id]
            assert (r.log_day, r.leaf_index, r.day_rows, r.root) == (day, i, len(rows), want)
            assert proofs.root_from(h, i, len(rows), r.proof) == want


def test_changed_added_and_removed_rows_are_named(spark, data_root, scratch):
    store = os.path.join(data_root, "sf0.001")
    runs.audit_log_proofs(spark, store, out_dir=scratch)
    log = read_table(spark, store, "audit_log")
    ids = sorted(r.audit_id for r in log.select("audit_id").collect())
    # The changes are made up for the test.
    forged = (log.where(F.col("audit_id") != ids[3])
              .withColumn("user_name", F.when(F.col("audit_id") == ids[5], "someone else").otherwise(F.col("user_name")))
              .unionByName(log.where(F.col("audit_id") == ids[7]).withColumn("audit_id", F.lit(ids[-1] + 1))))
    found = {r.audit_id: r.difference for r in runs.audit_log_differences(forged, scratch).collect()}
    assert found == {ids[3]: "REMOVED", ids[5]: "CHANGED", ids[-1] + 1: "ADDED"}
    assert runs.audit_log_differences(log, scratch).count() == 0
