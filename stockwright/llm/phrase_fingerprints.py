"""Fingerprints of texts from the phrases that a dictionary compressor finds in them.

A Lempel-Ziv parse cuts a text into phrases, each one character longer than a phrase
seen before.  Texts that would compress well together share many phrases, so the
minimum-hash signature of the phrase set estimates their likeness.  The parse runs
from left to right: a text that is changed towards its end keeps its earlier phrases.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import SpanHashes, mixed

HASHES = 64
GROUP = 256
_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _extend(text: str, phrases: set[str], word: str = "") -> str:
    """Parses ``text`` into ``phrases``, going on from ``word``; returns the unfinished phrase."""
    for c in text:
        word += c
        if word not in phrases:
            phrases.add(word)
            word = ""
    return word


def phrase_sets(text: str, keep: int, ending: str) -> tuple[set[str], set[str]]:
    """Phrases of ``text``, and of its first ``keep`` characters followed by ``ending``."""
    own: set[str] = set()
    word = _extend(text[:keep], own)
    other = set(own)
    _extend(text[keep:], own, word)
    _extend(ending, other, word)
    return own, other


def signatures(sets: list[set[str]]) -> np.ndarray:
    """One row of ``HASHES`` 16-bit minimum hashes per set; all zero for an empty one."""
    out = np.zeros((len(sets), HASHES), np.uint16)
    some = [i for i, s in enumerate(sets) if s]
    if some:
        phrases = [p for i in some for p in sets[i]]
        codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        ends = np.cumsum(np.fromiter(map(len, phrases), np.int64, len(phrases)))
        h = SpanHashes(codes + np.uint64(1))(np.append(0, ends[:-1]), ends)
        starts = np.cumsum([0] + [len(sets[i]) for i in some[:-1]])
        for k, factor in enumerate(_FACTORS):
            out[some, k] = mixed(np.minimum.reduceat(h * factor, starts)) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Share of equal hashes; ``both`` marks pairs in which each or neither set has phrases."""
    return np.where(both, (a == b).mean(axis=1), 0.0)


_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _neighbours(batches):
    """Fingerprints of rows (part, guest, doc_id, text), sorted by part with its guest last."""
    def finished(rows):
        sets, edits, digests = [], [], []
        for i, (part, guest, _, text) in enumerate(rows):
            following = rows[i + 1] if i + 1 < len(rows) else None
            if guest or following is None:
                sets.append(phrase_sets(text, len(text), "")[0])
                edits.append(set())
                digests.append("")
                continue
            half = len(text) // 2
            ending = following[3][:half]
            own, other = phrase_sets(text, len(text) - half, ending)
            sets.append(own)
            edits.append(other)
            digests.append(hashlib.sha256((text[:len(text) - half] + ending).encode()).hexdigest())
        own, other = signatures(sets), signatures(edits)
        full, edited = np.array([bool(s) for s in sets]), np.array([bool(s) for s in edits])
        at = np.array([i for i, r in enumerate(rows[:-1]) if not r[1]], int)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][2] for i in at], pa.int64()), pa.array([len(rows[i][3]) for i in at], pa.int64()),
             pa.array([digests[i] for i in at], pa.string()), pa.array([own[i].tobytes().hex() for i in at], pa.string()),
             pa.array([other[i].tobytes().hex() for i in at], pa.string()),
             pa.array(likeness(own[at], other[at], full[at] == edited[at])),
             pa.array(likeness(own[at], own[at + 1], full[at] == full[at + 1]))],
            names=[c.split()[0] for c in _SCHEMA.split(", ")])

    rows: list = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows.append(row)
            if len(rows) > GROUP:
                yield finished(rows)
                rows = rows[-1:]
    if len(rows) > 1:
        yield finished(rows)


def fingerprint_documents(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every whole text, and of the text with its second half taken from the next document's start.

    The next document is the one with the next larger doc_id, after the last the first; a lone document is its own.
    Null texts count as empty; empty texts are alike.  Rows that repeat a doc_id follow
    one another in the order of their text's hash.
    """
    spark = documents.sparkSession
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    splits = sorted({float("-inf"), 0.5, *cuts, float("inf")})
    placed = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(
        rows.withColumn("place", F.col("doc_id").cast("double"))).drop("place")
    # Each part also gets the first document after it.
    first = [tuple(r) for r in placed.groupBy("part").agg(F.min("doc_id")).orderBy("part").collect()]
    before = {first[(i + 1) % len(first)][1]: p for i, (p, _) in enumerate(first)}
    guests = placed.where(F.col("doc_id").isin(list(before))).withColumn("part", F.element_at(
        F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("doc_id"))) if before else placed.limit(0)
    both = placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return (both.select("part", "guest", "doc_id", "text").repartition("part")
            .sortWithinPartitions("part", "guest", "doc_id", F.xxhash64("text")).mapInArrow(_neighbours, _SCHEMA))
