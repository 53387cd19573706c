"""Mixing sources to target weights under a token budget.

Sources hang in a tree: domain, language, source.  The budget is handed down from
the root, at each node in proportion to the children's weights, but never beyond
what a child can give in ``max_epochs`` readings.  What a child cannot take goes to
its siblings; only what a whole subtree cannot take reaches its ancestors' other
children.  Each source then gives whole epochs and the beginning of one more, in an
order drawn from the seed, the epoch and the document's id.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import kept

LEVELS = ("domain", "language", "origin")
#: Parts of an epoch's order whose token sums place the cut, so that one part alone is summed row by row.
PARTS = 4096


def _path(depth: int) -> Column:
    return F.concat_ws("/", *(F.col(c) for c in LEVELS[:depth]))


def allocate(leaves: DataFrame, weights: Mapping[str, float], total: float, max_epochs: float) -> DataFrame:
    """``leaves`` (domain, language, origin, tokens) with the token ``budget`` of each.

    ``weights`` maps a path such as ``"web"``, ``"web/en"`` or ``"web/en/news"`` to its share
    among siblings; a path without an entry weighs 1, a weight of 0 shuts its subtree out.
    """
    weight = F.create_map(*(F.lit(x) for x in chain(*weights.items()))) if weights else None
    known = leaves.withColumn("budget", F.lit(float(total)))
    for depth in range(1, len(LEVELS) + 1):
        keys = list(LEVELS[:depth])
        own = F.coalesce(weight[_path(depth)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = (known.groupBy(*keys).agg(F.first("budget").alias("above"), (F.sum("tokens") * max_epochs).alias("most"))
                 .withColumn("weight", own))
        siblings = Window.partitionBy(*keys[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        # By rising most/weight, the children that fill up come first.  The level that the others
        # share is the largest of (budget left) / (weight left).
        order = siblings.orderBy(F.col("most") / F.col("weight"), keys[-1])
        left = F.col("above") - F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most")
        heavier = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        open_nodes = (nodes.where("weight > 0").withColumn("level", left / heavier)
                      .withColumn("level", F.max("level").over(siblings))
                      .select(*keys, F.least("most", F.col("level") * F.col("weight")).alias("given")))
        known = known.join(open_nodes, keys, "left").withColumn("budget", F.coalesce("given", F.lit(0.0))).drop("given")
    return known


def mix(documents: DataFrame, weights: Mapping[str, float], domains: Mapping[str, str], other_domain: str = "other",
        share: float = 1.0, max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """The documents (doc_id, text, lang, source, ...) of the mixture, each once per epoch that reads it.

    ``domains`` names the domain of a source; all others belong to ``other_domain``.  The
    budget is ``share`` of the corpus' words.  Column ``epoch`` counts from 0.  Null
    languages and sources form leaves of their own, called ``unknown``; a text without
    words takes no budget and comes with the documents around it.  Rows that repeat
    an id stay together.
    """
    named = F.create_map(*(F.lit(x) for x in chain(*domains.items())))[F.col("source")] if domains else F.lit(None)
    leaf = {"domain": F.coalesce(named, F.lit(other_domain)), "language": F.coalesce("lang", F.lit("unknown")),
            "origin": F.coalesce("source", F.lit("unknown"))}
    sizes = kept(documents.select("doc_id", *(v.alias(k) for k, v in leaf.items()),
                                  F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens")))
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(
        F.lit(1)).cast("int")
    plan = kept(allocate(leaves, weights, total * share, max_epochs).withColumn("epochs", whole)
                .withColumn("rest", F.greatest(F.lit(0), F.round(F.col("budget") - F.col("epochs") * F.col("tokens")))
                            .cast("long"))
                # A rest that rounds up to all of a source is one more whole epoch.
                .withColumns({"epochs": F.col("epochs") + F.expr("tokens > 0 and rest >= tokens").cast("int"),
                              "rest": F.when(F.expr("rest < tokens"), F.col("rest")).otherwise(0)}).drop("tokens"))
    key = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    part = F.shiftright(key, 52) + PARTS // 2
    placed = sizes.join(plan.where("rest > 0"), list(LEVELS)).withColumn("key", key).withColumn("part", part)
    along = Window.partitionBy(*LEVELS).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = (placed.groupBy(*LEVELS, "part", "rest").agg(F.sum("tokens").alias("n"))
           .withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
           .where("before <= rest and before + n > rest").select(*LEVELS, "part", "before"))
    within = Window.partitionBy(*LEVELS).orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last = (placed.join(cut, [*LEVELS, "part"]).groupBy(*LEVELS, "rest", "before", "part", "key")
            .agg(F.sum("tokens").alias("n")).withColumn("upto", F.col("before") + F.sum("n").over(within))
            .groupBy(*LEVELS).agg(F.min("part").alias("part"), F.max(F.when(F.expr("upto <= rest"), F.col("key"))).alias("last")))
    # Without a document before the cut in its part, the prefix ends with the part before.
    ends = kept(plan.join(last, list(LEVELS), "left").select(
        *(F.col(c).alias(f"mix_{c}") for c in LEVELS), F.col("epochs").alias("mix_epochs"),
        F.coalesce("last", F.shiftleft(F.col("part").cast("long") - PARTS // 2, 52) - 1,).alias("mix_last")))
    readings = F.col("mix_epochs") + F.when(
        F.xxhash64(F.lit(seed), "mix_epochs", "doc_id") <= F.col("mix_last"), 1).otherwise(0)
    return (documents.drop("epoch")
            .join(ends, [v == F.col(f"mix_{k}") for k, v in leaf.items()])
            .withColumn("mix_readings", readings).where("mix_readings > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("mix_readings") - 1)))
            .select(*documents.drop("epoch").columns, "epoch"))
