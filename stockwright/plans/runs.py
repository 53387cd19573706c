"""Write-side jobs: post, sweep, move, receive, gate, audit, validate, ingest.

Each run reads the store at ``store_dir`` and writes new table versions
under its output folder (``out_dir``, or a folder derived from the shared
``spark.checkpoint.dir`` and the store path).  Of the tables it only adds to it
writes just the added rows; ``extended_table`` reads them together with the
stored ones.  The input store is never modified.  Every id a run creates is derived from the input row that caused
it, and appends skip keys already present, so running a job twice leaves
its outputs as they were after the first run.  Each run returns its main
result, read back from what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import parse_ts, ts_lit
from ..operators import (allocation, audit, changes, demand, ingest, ledger, policy, postings, proofs,
                         quality, reorders, replay, shortages)
from ..sources.schemas import SCHEMAS
from ..sources.sinks import append_new, job_dir, read_sink, tasks_for, with_additions, write_table
from ..sources.store import Store, read_table

# Orders a run creates take ids from ranges of their own, one per kind, derived from
# the causing input row.
ORDER_ID_BASE = postings.ORDER_ID_BASE
REQUEST_ORDER_BASE = ORDER_ID_BASE + (1 << 59)
CROSSING_ORDER_BASE = ORDER_ID_BASE + (1 << 58)
SWEEP_ORDER_BASE = ORDER_ID_BASE + (1 << 60)

KEYS = {"usage_log": "log_id", "reorders": "order_id", "audit_log": "audit_id",
        "security_violations": "violation_id"}


def _p(root: str, name: str) -> str:
    return os.path.join(root, name)


def _add(rows: DataFrame, out: str, table: str) -> None:
    """Append ``rows`` to the run's additions to ``table``."""
    cols = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields]
    append_new(rows.select(*cols), _p(out, f"{table}_additions"), [KEYS[table]])


def extended_table(spark: SparkSession, store_dir: str, out_dir: str, table: str) -> DataFrame:
    """A stored table with the rows that a run wrote under ``out_dir`` for it."""
    return with_additions(read_table(spark, store_dir, table),
                          _p(out_dir, f"{table}_additions"), [KEYS[table]])


def _add_orders(orders: DataFrame, out: str) -> None:
    """Append new Pending orders; those too large to order go to ``failed_orders``."""
    fixed = {"status": F.lit("Pending")}
    book = orders.select(*[fixed.get(f.name, F.col(f.name) if f.name in orders.columns
                                     else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in SCHEMAS["reorders"].fields])
    _add(book.where(F.col("quantity").isNotNull()), out, "reorders")
    write_table(book.where(F.col("quantity").isNull())
                .withColumn("reason", F.lit(reorders.QUANTITY_TOO_LARGE)),
                _p(out, "failed_orders"))


def usage_log_ingest(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated usage table partitioned by day, plus a quarantine."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "usage_log_ingest", store_dir, out_dir)
    # Copies are found in as many tasks as the table needs: text columns make Spark sort the rows for it.
    n = tasks_for(s.usage_log)
    good, bad = ingest.ingest_usage(s.usage_log.repartition(n, "log_id"), s.resources)
    # Range-partition by (day, id) before the partitioned write: each task
    # writes a contiguous run of days, so the table gets about one file per
    # task plus one per day instead of one per task and day.
    # Sorting each file by resource and time lets row-group statistics prune
    # lookups of one resource.
    good = (good.repartitionByRange(n, "usage_day", "log_id")
            .sortWithinPartitions("usage_day", "res_id", "date_used"))
    table = write_table(good, _p(out, "usage_log"), partition_by=["usage_day"])
    write_table(bad, _p(out, "quarantine"))
    return table.select(*good.columns)


def usage_posting_run(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked posting of usage requests with every table it changes written."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "usage_posting_run", store_dir, out_dir)
    resources, usage_log, reorders_df = s.resources, s.usage_log, s.reorders
    detail = write_table(ledger.post_usage_detail(s.usage_requests, resources),
                         _p(out, "posting_detail"))
    posting = ledger.apply_postings(detail, resources)
    _add(posting.usage_rows, out, "usage_log")
    write_table(posting.snapshot, _p(out, "resources"))
    write_table(detail.where(F.col("outcome") == ledger.REJECTED)
                .select("request_id", "res_id", "requested_at", "quantity_used", "reason"),
                _p(out, "rejected_requests"))
    crossings = postings.first_crossings(detail, reorders.active_order_resources(reorders_df))
    usage = usage_log.unionByName(posting.usage_rows)
    orders = write_table(postings.automatic_orders(crossings, usage, resources),
                         _p(out, "auto_orders"))
    _add_orders(orders, out)
    _add(postings.audit_rows(detail, orders, resources), out, "audit_log")
    return posting.outcomes


def reorder_sweep_run(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                      as_of=None) -> DataFrame:
    """Sweep low resources into Pending orders and append them to the order book.

    Orders of sweeps at other times count as active.  Those of this very time do not, so
    repeating a sweep returns the same orders and adds none; ``summary`` counts the added.
    """
    s = Store(spark, store_dir)
    out = job_dir(spark, "reorder_sweep_run", store_dir, out_dir)
    path, schema = _p(out, "reorders_additions"), SCHEMAS["reorders"]
    others = read_sink(spark, path, schema).where(F.col("order_date") != ts_lit(parse_ts(as_of)))
    sweep = write_table(reorders.sweep_reorders(s.resources, s.suppliers,
                                                s.reorders.unionByName(others), s.usage_log, as_of),
                        _p(out, "sweep"))
    swept = F.pmod(F.xxhash64(F.lit("sweep"), "res_id", "order_date"), F.lit(1 << 59))
    orders = sweep.withColumn("order_id", F.lit(SWEEP_ORDER_BASE) + swept)
    known = read_sink(spark, path, schema).select("order_id")
    write_table(orders.where(F.col("quantity").isNotNull()).join(known, "order_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("orders_created")), _p(out, "summary"))
    _add_orders(orders, out)
    return sweep.orderBy(F.col("stock_ratio").asc_nulls_last(), "res_id")


def order_status_run(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status moves with guards and stamps; delivered orders credited once, in stock as wide as after a bulk receipt."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "order_status_run", store_dir, out_dir)
    classified = write_table(reorders.classify_status_changes(s.status_changes, s.reorders),
                             _p(out, "classified_changes"))
    write_table(reorders.order_book_after(s.status_changes, s.reorders, classified),
                _p(out, "reorders"))
    credited = reorders.credit_deliveries(s.status_changes, s.reorders, s.resources, classified)
    snap = s.resources.drop("stock_level", "last_updated").join(credited, "res_id", "inner")
    write_table(snap.select(*SCHEMAS["resources"].names), _p(out, "resources"))
    outcomes = write_table(reorders.status_change_outcomes(classified), _p(out, "outcomes"))
    write_table(outcomes.where(F.col("outcome") == reorders.REJECTED), _p(out, "rejected_changes"))
    return outcomes


def bulk_delivery_run(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                      as_of=None) -> DataFrame:
    """Receive delivery batches into stock; reject batches with mismatched lists.

    Stock in the written snapshot is decimal(20,2): credits may add up to more than the
    stored column holds.
    """
    s = Store(spark, store_dir)
    out = job_dir(spark, "bulk_delivery_run", store_dir, out_dir)
    d = ledger.bulk_delivery_full(s.deliveries, s.resources, as_of)
    batches = write_table(d.batches, _p(out, "batches"))
    write_table(d.snapshot.select(*SCHEMAS["resources"].names), _p(out, "resources"))
    write_table(batches.where(F.col("outcome") == ledger.REJECTED), _p(out, "rejected_batches"))
    return batches


def change_control_run(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate the change feed, log violations and audit rows, merge allowed changes."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "change_control_run", store_dir, out_dir)
    judged = write_table(policy.judge_changes(policy.distinct_changes(s.row_changes), s.holidays),
                         _p(out, "judged_changes"))
    viol = policy.violations_from(judged)
    _add(viol, out, "security_violations")
    auto = reorders.auto_reorder(judged, s.reorders, s.resources, s.usage_log)
    _add(audit.with_audit_id(audit.audit_trail_rows(judged, auto)), out, "audit_log")
    allowed = judged.where(F.col("verdict") == policy.ALLOWED)
    write_table(changes.merge_resource_changes(s.resources, allowed), _p(out, "resources"))
    return judged.select(*policy.GATE_COLUMNS)


def audit_trail_append(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit row per change, appended to the audit log under stable ids."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "audit_trail_append", store_dir, out_dir)
    judged = policy.judge_changes(policy.distinct_changes(s.row_changes), s.holidays)
    rows = audit.with_audit_id(audit.change_audit_rows(judged))
    rows = write_table(rows.select("audit_id", *audit.AUDIT_OUT_COLUMNS), _p(out, "audit_rows"))
    _add(rows, out, "audit_log")
    return rows


def audit_report_run(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                     as_of=None, days_back: float = 7) -> DataFrame:
    """The periodic audit report: summary, counts by table, latest denials, busiest users."""
    out = job_dir(spark, "audit_report_run", store_dir, out_dir)
    log = Store(spark, store_dir).audit_log
    return write_table(audit.audit_report(log, as_of, days_back), _p(out, "report"))


def data_quality_run(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integrity rules of the core tables: violation rows and a per-rule summary."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "data_quality_run", store_dir, out_dir)
    v = write_table(quality.check_constraints(s.suppliers, s.resources, s.usage_log, s.reorders),
                    _p(out, "violations"))
    return write_table(quality.quality_summary(v), _p(out, "summary"))


def resource_snapshot_merge(spark: SparkSession, store_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """New resources snapshot with the calendar-allowed changes merged in."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "resource_snapshot_merge", store_dir, out_dir)
    snap = changes.resource_snapshot_merge(s.resources, s.row_changes, s.holidays)
    return write_table(snap, _p(out, "resources"))


# Jobs that return an operator's result and also write what it changes.

def append_rows(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                as_of=None) -> DataFrame:
    """The usage log with the usage requests appended, written as a new version."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "append_rows", store_dir, out_dir)
    return write_table(changes.append_rows(s.usage_log, s.usage_requests, as_of),
                       _p(out, "usage_log"))


def post_usage(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked posting: outcomes, accepted usage rows and the new stock snapshot."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "post_usage", store_dir, out_dir)
    detail = write_table(ledger.post_usage_detail(s.usage_requests, s.resources),
                         _p(out, "posting_detail"))
    posting = ledger.apply_postings(detail, s.resources)
    _add(posting.usage_rows, out, "usage_log")
    write_table(posting.snapshot, _p(out, "resources"))
    return write_table(posting.outcomes, _p(out, "outcomes"))


def request_reorders(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                     as_of=None) -> DataFrame:
    """Guarded reorder requests; created orders are appended to the order book."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "request_reorders", store_dir, out_dir)
    res = write_table(reorders.request_reorders(s.reorder_requests, s.resources, s.reorders,
                                                s.usage_log, as_of), _p(out, "outcomes"))
    created = res.where(F.col("outcome") == reorders.CREATED)
    _add_orders(created.withColumn("order_id", F.lit(REQUEST_ORDER_BASE) + F.col("request_id")), out)
    return res


def auto_reorder(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Automatic orders at first threshold crossings, appended to the order book."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "auto_reorder", store_dir, out_dir)
    orders = write_table(reorders.auto_reorder(s.row_changes, s.reorders, s.resources,
                                               s.usage_log).select(*reorders.AUTO_REORDER_COLUMNS),
                         _p(out, "auto_orders"))
    _add_orders(orders.withColumn("order_id", F.lit(CROSSING_ORDER_BASE) + F.col("change_id")), out)
    return orders


def apply_status_changes(spark: SparkSession, store_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The order book after the status moves, with per-change outcomes written alongside."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "apply_status_changes", store_dir, out_dir)
    classified = write_table(reorders.classify_status_changes(s.status_changes, s.reorders),
                             _p(out, "classified_changes"))
    write_table(reorders.status_change_outcomes(classified), _p(out, "outcomes"))
    write_table(reorders.order_book_after(s.status_changes, s.reorders, classified),
                _p(out, "reorders"))
    return write_table(reorders.apply_status_changes(s.status_changes, s.reorders, classified),
                       _p(out, "order_status"))


def bulk_delivery(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                  as_of=None) -> DataFrame:
    """Checked bulk receipt: batch outcomes, with the credited snapshot written."""
    return bulk_delivery_run(spark, store_dir,
                             out_dir or job_dir(spark, "bulk_delivery", store_dir), as_of)


def violation_log(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violation rows of the denied changes, appended to the violation log."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "violation_log", store_dir, out_dir)
    viol = write_table(policy.violation_log(s.row_changes, s.holidays), _p(out, "violations"))
    _add(viol, out, "security_violations")
    return viol


def audit_trail(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every audit row of the change feed, appended to the audit log under stable ids."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "audit_trail", store_dir, out_dir)
    judged = policy.judge_changes(policy.distinct_changes(s.row_changes), s.holidays)
    auto = reorders.auto_reorder(judged, s.reorders, s.resources, s.usage_log)
    rows = write_table(audit.with_audit_id(audit.audit_trail_rows(judged, auto)),
                       _p(out, "audit_rows"))
    _add(rows, out, "audit_log")
    return rows.select(*audit.AUDIT_OUT_COLUMNS)


def replenishment_replay(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                         as_of=None) -> DataFrame:
    """Stock rebuilt event by event; the rebuilt order book is written as ``reorders``."""
    s = Store(spark, store_dir)
    out = job_dir(spark, "replenishment_replay", store_dir, out_dir)
    classified = write_table(reorders.classify_status_changes(s.status_changes, s.reorders),
                             _p(out, "classified_changes"))
    events = write_table(replay.replay_events(s.resources, s.reorders, s.usage_requests, s.status_changes,
                                              s.deliveries, as_of, classified=classified),
                         _p(out, "events"))
    write_table(replay.rebuilt_orders(events, s.resources, s.reorders, s.status_changes,
                                      s.usage_log, classified), _p(out, "reorders"))
    return write_table(replay.stock_totals(events, s.resources), _p(out, "stock"))


def stockout_incidents(spark: SparkSession, store_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Stretches in which draws were refused for lack of stock, what was missing, and when the next receipt came."""
    s, out = Store(spark, store_dir), job_dir(spark, "stockout_incidents", store_dir, out_dir)
    classified = write_table(reorders.classify_status_changes(s.status_changes, s.reorders), _p(out, "classified_changes"))
    events = replay.replay_events(s.resources, s.reorders, s.usage_requests, s.status_changes, s.deliveries, as_of,
                                  classified=classified)
    found = write_table(shortages.receipts_and_refusals(events), _p(out, "shortage_events"))
    return write_table(shortages.stockout_incidents(found, s.usage_requests), _p(out, "incidents"))


def supplier_constrained_reorders(spark: SparkSession, store_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Orders for all low resources, cut to what each supplier can take on.

    A supplier's limit is the value of its busiest month less what is still open with it.
    """
    s, out = Store(spark, store_dir), job_dir(spark, "supplier_constrained_reorders", store_dir, out_dir)
    wanted = reorders.sweep_reorders(s.resources, s.suppliers, s.reorders, s.usage_log, as_of).where("quantity is not null")
    orders = write_table(wanted.select("res_id", "supplier_id", "quantity")
                         .join(s.resources.select("res_id", "stock_level", "unit_price"), "res_id"), _p(out, "wanted_orders"))
    limits = write_table(allocation.supplier_limits(s.reorders, s.resources, as_of), _p(out, "supplier_limits"))
    return write_table(allocation.constrained_reorders(orders, limits), _p(out, "constrained_orders"))


def demand_forecast(spark: SparkSession, store_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Quantiles of each resource's demand over the lead time and the cover period, beside what was used later.

    Writes the fitted ``demand_model`` for later runs, and ``forecast_losses``: how well each
    quantile did, beside a normal distribution.
    """
    s, out = Store(spark, store_dir), job_dir(spark, "demand_forecast", store_dir, out_dir)
    model = write_table(demand.fit_demand(s.resources, s.usage_log, as_of), _p(out, "demand_model"))
    graded = write_table(demand.with_actual(demand.forecast_demand(model), s.later_usage, as_of), _p(out, "demand_forecast"))
    write_table(demand.forecast_losses(graded, model), _p(out, "forecast_losses"))
    return graded


def audit_log_proofs(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """A proof for every audit row, and one root per day.

    Writes ``audit_roots``, to be kept elsewhere, and ``audit_leaves``, with which
    :func:`audit_log_differences` names the rows that were changed since.
    """
    log, out = Store(spark, store_dir).audit_log, job_dir(spark, "audit_log_proofs", store_dir, out_dir)
    found = write_table(proofs.audit_proofs(log), _p(out, "audit_proofs"))
    write_table(found.select("log_day", "day_rows", "root").distinct(), _p(out, "audit_roots"))
    write_table(log.select("audit_id", F.to_date("operation_date").alias("log_day"), F.lower(F.hex(proofs.leaf_hash())).alias("leaf")),
                _p(out, "audit_leaves"))
    return found


def audit_log_differences(audit_log: DataFrame, out_dir: str) -> DataFrame:
    """Rows of ``audit_log`` changed, added or removed since the proofs in ``out_dir`` were made."""
    read = audit_log.sparkSession.read
    return proofs.compare_with_proofs(audit_log, read.parquet(_p(out_dir, "audit_leaves")), read.parquet(_p(out_dir, "audit_roots")))
