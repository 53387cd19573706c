"""Exact duplicates, found by merging sorted runs of digests in a tree.

Every partition of the documents gives one run: its distinct text digests in sorted
order, each with the smallest document that has it.  In each round, runs whose numbers
differ in one digit trade parts and merge them, so a run covers fewer digests from more
partitions each time.  After the last round every digest lies in one run.  Copies are
combined in every round, so a text that fills a third of all rows is never more than
``fan_in`` entries at one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import kept

#: Runs merged into one in each round; two give the binomial tree in its plain form.
FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with one space for each stretch of white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _merged(runs: DataFrame) -> DataFrame:
    """One entry per digest of each run: the smallest identifier and the number of rows.

    Texts are taken as equal only if their length agrees as well as their digest.
    """
    return runs.groupBy("run", "digest", "length").agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))


def _digit_places(runs: int, fan_in: int) -> int:
    places = 1
    while fan_in ** places < runs:
        places += 1
    return places


def mark_copies(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Which document stays of every group of equal texts.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Texts are equal when they are
    identical after each stretch of white space has become one space.  Returns one row per
    input row: ``doc_id``, ``keep_id`` (the smallest doc_id with this text), ``group_size``,
    ``kept`` and ``text_sha256``.

    Null texts count as empty, and all empty texts as equal.  If a doc_id comes twice with
    one text, only one of the rows is kept.  A null doc_id stays only if no row of the group
    has an id.  No rows give no rows.
    """
    text = normalised(F.col("text"))
    # The row number holds the number of the partition in its upper bits.
    row = F.monotonically_increasing_id()
    rows = kept(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.length(text).alias("length"),
                            row.alias("row"), F.shiftright(row, 33).alias("run")))
    parts = (rows.agg(F.max("run")).first()[0] or 0) + 1
    places = _digit_places(parts, fan_in)
    # The place of a digest in sorted order, as the number of the run that will hold it.
    leaf = F.shiftright(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") * fan_in ** places, 32)

    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    own = _merged(rows.select("run", "digest", "length", first.alias("first"), F.lit(1).cast("long").alias("rows")))
    runs = own
    for done in range(1, places + 1):
        rest = fan_in ** (places - done)
        # The digits settled so far come from the digest, the others still from the run.
        runs = _merged(runs.withColumn("run", (leaf - leaf % rest) + F.col("run") % rest).repartition("run"))

    # Copies learn of their group through their own run, which divides the largest groups.
    groups = runs.where("rows > 1").select("digest", "length", "first", "rows")
    told = own.select("run", "digest", "length").join(groups, ["digest", "length"])
    found = rows.join(told, ["run", "digest", "length"], "left")
    return found.select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1).cast("long")).alias("group_size"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
