"""Streams equal their batch jobs across micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stockwright.operators import ingest, ledger, policy
from stockwright.sources.sinks import append_new, on_days_of
from stockwright.sources.store import read_table
from stockwright.streaming import change_gate, stock_monitor, usage_ingest
from stockwright.streaming.common import run_to_end

from .builders import req, res, table
from .helpers import rows_of, same_rows


def _feed(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files into ``folder``, rows shuffled across files."""
    shuffled = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(parts)))
    paths = []
    for b in range(parts):
        p = os.path.join(folder, f"part-{b:03d}")
        shuffled.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


_ARRIVALS = [0]


def _arrive(paths, dest, names):
    """Hard-link the files of ``names`` into ``dest``; each arrival is a new file."""
    os.makedirs(dest, exist_ok=True)
    for i in names:
        _ARRIVALS[0] += 1
        for f in os.listdir(paths[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(paths[i], f),
                        os.path.join(dest, f"{_ARRIVALS[0]:04d}-{i:03d}-{f}"))


def test_usage_stream_equals_batch_after_restart(spark, store, scratch):
    usage = read_table(spark, store, "usage_log")
    resources = read_table(spark, store, "resources")
    paths = _feed(usage, os.path.join(scratch, "parts"), 4, 7)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _arrive(paths, src, [0, 1])
    run_to_end(usage_ingest.start(spark, src, resources, out, max_files_per_trigger=1))
    _arrive(paths, src, [2, 3, 0])   # part 0 arrives again: its rows are replays
    run_to_end(usage_ingest.start(spark, src, resources, out, max_files_per_trigger=1))
    good, bad = ingest.ingest_usage(usage, resources)
    assert same_rows(rows_of(usage_ingest.result(spark, out)), rows_of(good))
    q = spark.read.parquet(os.path.join(out, "quarantine")).select("log_id", "reason")
    assert same_rows(rows_of(q), rows_of(bad.select("log_id", "reason")))


def test_change_gate_stream_equals_batch(spark, store, scratch):
    changes = read_table(spark, store, "row_changes")
    holidays = read_table(spark, store, "holidays")
    paths = _feed(changes, os.path.join(scratch, "parts"), 3, 11)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _arrive(paths, src, [2])
    run_to_end(change_gate.start(spark, src, holidays, out))
    _arrive(paths, src, [0, 1, 2])
    run_to_end(change_gate.start(spark, src, holidays, out, max_files_per_trigger=1))
    want = policy.gate_changes(changes, holidays)
    assert same_rows(rows_of(change_gate.result(spark, out)), rows_of(want))
    viol = spark.read.parquet(os.path.join(out, "security_violations"))
    assert viol.count() == want.where(F.col("verdict") == "DENIED").count()


def test_stock_monitor_equals_batch_whatever_the_arrival_order(spark, data_root, scratch):
    store = os.path.join(data_root, "sf0.001")
    requests = read_table(spark, store, "usage_requests")
    # arrival follows request_id; requested_at may run up to three days behind
    ordered = requests.withColumn("_b", (F.col("request_id") % 1000000 * 4
                                         / F.lit(requests.agg(F.max("request_id")).first()[0] + 1))
                                  .cast("int"))
    parts = []
    for b in range(4):
        p = os.path.join(scratch, "parts", f"p{b}")
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(p)
        parts.append(p)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _arrive(parts, src, [0, 1])
    tables = [read_table(spark, store, t) for t in ("resources", "reorders", "usage_log")]
    first = stock_monitor.StockMonitor(spark, *tables, out)
    run_to_end(first.start(src, max_files_per_trigger=1))
    _arrive(parts, src, [2, 3, 1])      # restart from the checkpoint; part 1 arrives again
    again = stock_monitor.StockMonitor(spark, *tables, out)
    run_to_end(again.start(src, max_files_per_trigger=1))
    again.close()
    want = rows_of(ledger.post_usage(requests, tables[0]))
    assert same_rows(rows_of(again.outcomes()), want)
    assert again.late_requests().count() == 0
    audit = spark.read.parquet(os.path.join(out, "audit_log_additions"))
    assert audit.where("table_name = 'USAGE_LOG'").count() == len(want)
    again.close()
    assert same_rows(rows_of(again.outcomes()), want)


def test_stock_monitor_equals_batch_on_whole_stores(spark, data_root, scratch):
    for name in ("sf0.01", "odd"):
        store = os.path.join(data_root, name)
        got = stock_monitor.stream_stock_monitor(spark, store, os.path.join(scratch, name))
        want = ledger.post_usage(read_table(spark, store, "usage_requests"),
                                 read_table(spark, store, "resources"))
        assert same_rows(rows_of(got), rows_of(want)), name


def test_stock_monitor_keeps_requests_that_come_too_late(spark, scratch):
    resources = table(spark, "resources", [res(1, 10, 3)])
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    monitor = stock_monitor.StockMonitor(spark, resources, table(spark, "reorders", []),
                                         table(spark, "usage_log", []), out)
    arrivals = [[req(1, 1, "2025-12-01 00:00:00", 2), req(2, 1, "2025-12-10 00:00:00", 3)],
                [req(3, 1, "2025-12-07 12:00:00", 4), req(4, 1, "2025-12-06 00:00:00", 1)]]
    for rows in arrivals:
        table(spark, "usage_requests", rows).coalesce(1).write.mode("append").parquet(src)
        run_to_end(monitor.start(src))
    monitor.close()
    assert {r.request_id: int(r.balance_after) for r in monitor.outcomes().collect()} == {
        1: 8, 3: 4, 2: 1}
    assert [r.request_id for r in monitor.late_requests().collect()] == [4]


def test_appends_read_only_the_days_of_the_new_rows(spark, scratch):
    path = os.path.join(scratch, "sink")
    rows = spark.sql("""SELECT id, date_add(DATE'2025-01-01', CAST(id % 5 AS INT)) AS day
                        FROM range(50)""")
    append_new(rows, path, ["id"], "day")
    one_day = rows.where("day = '2025-01-02'")
    known = spark.read.parquet(path).where(on_days_of(one_day, "day"))
    assert all("day=2025-01-02" in f for f in known.select("_metadata.file_path").distinct()
               .toPandas()["file_path"])
    assert "(day#" in str(known._jdf.queryExecution()).split("PartitionFilters: ")[1].split("]")[0]
    assert append_new(one_day.union(one_day), path, ["id"], "day").count() == 50


def test_declared_schemas_stay_unchanged_after_stream_jobs(spark, store, scratch):
    from stockwright.sources.schemas import SCHEMAS
    before = {k: v.simpleString() for k, v in SCHEMAS.items()}
    run_to_end(usage_ingest.start(spark, os.path.join(store, "usage_log.parque[t]"),
                                  read_table(spark, store, "resources"), scratch))
    usage_ingest.result(spark, scratch).count()
    assert {k: v.simpleString() for k, v in SCHEMAS.items()} == before
    assert len(read_table(spark, store, "usage_log").columns) == 8


def test_stock_monitor_orders_equal_the_posting_run(spark, store, scratch):
    from stockwright.plans import runs
    out = os.path.join(scratch, "stream")
    stock_monitor.stream_stock_monitor(spark, store, out_dir=out).count()
    runs.usage_posting_run(spark, store, out_dir=os.path.join(scratch, "batch"))
    cols = ["order_id", "res_id", "order_date", "quantity", "expected_delivery"]
    got = spark.read.parquet(os.path.join(out, "auto_orders")).select(*cols).collect()
    want = spark.read.parquet(os.path.join(scratch, "batch", "auto_orders")).select(*cols).collect()
    assert len(want) > 0 and sorted(got) == sorted(want)


def test_change_gate_stream_keeps_auto_reorder_audit_rows(spark, store, scratch):
    from stockwright.plans import operations
    changes = read_table(spark, store, "row_changes")
    paths = _feed(changes, os.path.join(scratch, "parts"), 3, 5)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    extra = dict(reorders_df=read_table(spark, store, "reorders"),
                 resources=read_table(spark, store, "resources"),
                 usage_log=read_table(spark, store, "usage_log"))
    holidays = read_table(spark, store, "holidays")
    _arrive(paths, src, [1])
    run_to_end(change_gate.start(spark, src, holidays, out, **extra))
    _arrive(paths, src, [0, 2])
    run_to_end(change_gate.start(spark, src, holidays, out, max_files_per_trigger=1, **extra))
    got = rows_of(change_gate.auto_reorder_audit(spark, out).drop("audit_id"))
    want = rows_of(operations.audit_auto_reorders(spark, store))
    assert len(want) > 0 and same_rows(got, want)
