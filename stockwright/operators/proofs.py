"""A tamper-evident audit log: one hash per day, and a short proof for every row.

The rows of a day are the leaves of a hash tree.  Each level pairs the hashes of the one
below it, so the last hash depends on every row, and a row can be checked with one
hash per level.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.prefix import blocked_running_sum
from ..functions.timefn import epoch_micros
from ..sources.schemas import SCHEMAS

#: Levels of the tree that one group covers: 4096 rows.
GROUP_LEVELS = 12


def leaf_hash() -> Column:
    """SHA-256 of a row: its columns in table order, each as its length in bytes, a colon and its text."""
    def written(name: str) -> Column:
        text = (epoch_micros(name) if name == "operation_date" else F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    row = F.concat(*[written(f.name) for f in SCHEMAS["audit_log"].fields])
    return F.unhex(F.sha2(F.concat(F.unhex(F.lit("00")), F.encode(row, "UTF-8")), 256))


def _pair(left: Column, right: Column) -> Column:
    return F.unhex(F.sha2(F.concat(F.unhex(F.lit("01")), left, right), 256))


def _next_level(hashes: Column) -> Column:
    """Neighbours of a level hashed together; a last one left over moves up as it is."""
    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(hashes) / 2).cast("int") - 1), lambda i: F.when(
        2 * i + 1 < F.size(hashes), _pair(F.get(hashes, 2 * i), F.get(hashes, 2 * i + 1))).otherwise(F.get(hashes, 2 * i)))


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Groups of nodes with the hashes of every level in them: ``log_day``, ``node`` (of the group), ``level_0`` and so on."""
    groups = (nodes.groupBy("log_day", F.shiftright("node", levels).alias("node"))
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda n: n["hash"]).alias("level_0")))
    for i in range(levels):
        groups = groups.withColumn(f"level_{i + 1}", _next_level(F.col(f"level_{i}")))
    return groups


def _partners(place: Column, levels: int) -> Column:
    """A node's partners within its group, from the bottom up."""
    found = []
    for i in range(levels):
        at = F.shiftright(place, i).cast("int")
        found.append(F.get(F.col(f"level_{i}"), at.bitwiseXOR(F.lit(1))))
    return F.array_compact(F.array(*found))


def audit_proofs(audit_log: DataFrame, levels: int = GROUP_LEVELS) -> DataFrame:
    """The place, proof and day's root of every audit row: ``audit_id``, ``log_day``, ``leaf_index``, ``day_rows``, ``proof``, ``root``.

    Rows count by ``audit_id`` within the date of their ``operation_date``.  Groups of 4096 rows are
    hashed up to one node each, the nodes again in groups, until each day has one: a day of
    any size takes a few rounds, and no task holds more than a group.
    """
    rows = audit_log.select("audit_id", F.to_date("operation_date").alias("log_day"), leaf_hash().alias("hash"))
    # Ids are looked through in blocks, so a day with very many rows is split.
    rows = blocked_running_sum(rows, ["log_day"], F.shiftright("audit_id", levels), [F.asc("audit_id")], F.lit(1), "place")
    leaves = rows.select("audit_id", "log_day", (F.col("place") - 1).cast("long").alias("node"), "hash")
    days = leaves.groupBy("log_day").agg(F.count("*").alias("day_rows"))
    most = days.agg(F.max("day_rows")).first()[0] or 0

    places = leaves.select("audit_id", "log_day", F.col("node").alias("leaf_index"), F.col("node"),
                           F.array().cast("array<binary>").alias("proof"))
    nodes = leaves.select("log_day", "node", "hash")
    while True:
        groups = _climb(nodes, levels)
        top = F.get(F.col(f"level_{levels}"), F.lit(0))
        partners = _partners(F.col("member") % (1 << levels), levels)
        places = (places.withColumn("member", F.col("node")).withColumn("node", F.shiftright("node", levels))
                  .join(groups, ["log_day", "node"])
                  .select("audit_id", "log_day", "leaf_index", "node", F.concat("proof", partners).alias("proof"), top.alias("root")))
        most = -(-most // (1 << levels))
        if most <= 1:
            break
        nodes, places = groups.select("log_day", "node", top.alias("hash")), places.drop("root")
    return places.join(days, "log_day").select(
        "audit_id", "log_day", "leaf_index", "day_rows", F.transform("proof", lambda h: F.lower(F.hex(h))).alias("proof"),
        F.lower(F.hex("root")).alias("root"))


def root_from(leaf: bytes, leaf_index: int, day_rows: int, proof: list[str]) -> str:
    """The day's root that a single row's hash and proof lead to, without the table."""
    partners = iter(proof)
    while day_rows > 1:
        if leaf_index % 2 or leaf_index + 1 < day_rows:
            partner = bytes.fromhex(next(partners))
            pair = partner + leaf if leaf_index % 2 else leaf + partner
            leaf = hashlib.sha256(b"\x01" + pair).digest()
        leaf_index, day_rows = leaf_index // 2, (day_rows + 1) // 2
    return leaf.hex()


def compare_with_proofs(audit_log: DataFrame, leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of the log that differ from an earlier state: ``log_day``, ``audit_id`` and ``difference``.

    ``leaves`` (``audit_id``, ``log_day``, ``leaf``) and ``roots`` (``log_day``, ``root``) were kept then.  Only days
    whose root has changed are compared row by row.
    """
    now = audit_log.select("audit_id", F.to_date("operation_date").alias("log_day"), F.lower(F.hex(leaf_hash())).alias("leaf"))
    today = audit_proofs(audit_log).select("log_day", "root").distinct()
    changed = (roots.join(today.withColumnRenamed("root", "new_root"), "log_day", "full")
               .where("not (root <=> new_root)").select("log_day"))
    before = leaves.select("audit_id", "log_day", F.col("leaf").alias("old_leaf"))
    difference = (F.when(F.col("old_leaf").isNull(), "ADDED").when(F.col("leaf").isNull(), "REMOVED")
                  .when(F.col("leaf") != F.col("old_leaf"), "CHANGED"))
    return (now.join(changed, "log_day", "left_semi").join(before.join(changed, "log_day", "left_semi"), ["log_day", "audit_id"], "full")
            .select("log_day", "audit_id", difference.alias("difference")).where("difference is not null"))
