"""Nearest neighbours by several learned binary codes.

Vectors are centred, rotated in several ways and cut to signs; the rotations are learned so
that the signs lose little.  Near vectors differ in few bits of at least one code.  So a query
is compared with the codes of each block of rows, one machine word per code for vectors of
64 numbers, and only what one of them brings up is compared by all bits and then by the
vectors themselves.  How many bits may differ is learned from true neighbours in the whole
table, so the codes select more sharply as the table grows and neighbours come closer.

A stated set of queries meets all rows in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import kept

ROTATIONS = 4
WORD_BITS = 64
ROW_BLOCK, QUERY_BLOCK = 65536, 8192
#: Vectors whose true neighbours set the limits of the search.
ASKED_TO_LEARN = 64


@dataclass
class Codes:
    centre: np.ndarray
    rotations: np.ndarray
    reach: int = 0
    radius: int = 0

    @classmethod
    def learn(cls, sample: np.ndarray, steps: int = 20) -> Codes:
        """Rotations by alternating signs and least squares."""
        centre = sample.mean(axis=0)
        x, made = sample - centre, []
        _, _, axes = np.linalg.svd(x.T @ x)
        for seed in range(ROTATIONS):
            turn = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))[0]
            v = x @ axes.T
            for _ in range(steps):
                u, _, w = np.linalg.svd(np.where(v @ turn >= 0, 1.0, -1.0).T @ v)
                turn = (u @ w).T
            made.append(axes.T @ turn)
        return cls(centre, np.hstack(made))

    @property
    def full_words(self) -> int:
        """Words that can bring up a row by themselves: those without filling, or the only one."""
        return max(1, self.rotations.shape[1] // WORD_BITS)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of words per vector, the last word filled up with zeros."""
        signs = np.packbits((vectors - self.centre) @ self.rotations >= 0, axis=1)
        return np.pad(signs, ((0, 0), (0, -signs.shape[1] % 8))).view(np.uint64)

    def fit(self, vectors: np.ndarray, neighbours: np.ndarray, recall: float) -> None:
        """The least limits within which ``recall`` of these pairs find each other.

        ``reach`` limits the bits that differ in the most similar word, ``radius`` those in all.
        """
        bits = np.bitwise_count(self.encode(vectors) ^ self.encode(neighbours)).astype(int)
        self.reach, self.radius = WORD_BITS, self.rotations.shape[1]
        if len(bits):
            self.radius = int(np.quantile(bits.sum(axis=1), (1 + recall) / 2, method="higher"))
            closest = np.where(bits.sum(axis=1) <= self.radius, bits[:, :self.full_words].min(axis=1), WORD_BITS)
            self.reach = int(np.quantile(closest, recall, method="higher"))


class Index:
    """One block of codes, word by word."""

    def __init__(self, codes: np.ndarray, full_words: int):
        self.codes, self.words = codes, np.ascontiguousarray(codes.T[:full_words])
        # Reused by every query: new memory of this size costs more than the comparison.
        self.differing = np.empty(len(codes), np.uint64)
        self.bits, self.fewest = np.empty((2, len(codes)), np.uint8)

    def within(self, code: np.ndarray, reach: int, radius: int, least: int) -> np.ndarray:
        """Rows within ``reach`` in one word and ``radius`` in all; both grow until ``least`` rows, or all, are found."""
        self.fewest.fill(WORD_BITS)
        for word, own in zip(self.words, code, strict=False):
            np.bitwise_count(np.bitwise_xor(word, own, out=self.differing), out=self.bits)
            np.minimum(self.fewest, self.bits, out=self.fewest)
        while True:
            rows = np.flatnonzero(self.fewest <= reach)
            rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int32) <= radius]
            if len(rows) >= min(least, len(self.codes)):
                return rows
            reach, radius = reach + 2, radius + max(4, radius // 8)


def _usable(column: str):
    size = F.size(column)
    return ((size > 0) & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
            & F.exists(column, lambda x: x != 0))


def _blocks(df: DataFrame, size: int, total: int, prefix: str) -> DataFrame:
    """Rows (id, vector) gathered into about total/size blocks of raw bytes."""
    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({f"{prefix}_block": group["block"].iloc[:1],
                             f"{prefix}_ids": [group["id"].to_numpy(np.int64).tobytes()],
                             f"{prefix}_vectors": [np.stack(group["vector"]).astype(np.float64).tobytes()]})
    return (df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(-(-total // size) or 1)).cast("long")).groupBy("block")
            .applyInPandas(gather, f"{prefix}_block long, {prefix}_ids binary, {prefix}_vectors binary"))


def _neighbours(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each of a few ``vectors`` and its true ``k`` nearest in all blocks of ``rows``."""
    def closest(batches):
        for batch in batches:
            for r in batch.to_pylist():
                x = np.frombuffer(r["row_vectors"]).reshape(-1, vectors.shape[1])
                apart = (x ** 2).sum(axis=1) - 2 * vectors @ x.T
                apart[ids[:, None] == np.frombuffer(r["row_ids"], np.int64)] = np.inf
                near = np.argpartition(apart, min(k, len(x)) - 1, axis=1)[:, :k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(ids)), near.shape[1])), pa.array(np.take_along_axis(apart, near, 1).ravel()),
                     pa.array([v.tobytes() for v in x[near.ravel()]], pa.binary())], names=["asked", "apart", "vector"])

    order = Window.partitionBy("asked").orderBy("apart")
    found = (rows.select("row_ids", "row_vectors").mapInArrow(closest, "asked long, apart double, vector binary")
             .where(F.col("apart") < float("inf")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect())
    return (vectors[[r.asked for r in found]],
            np.frombuffer(b"".join(r.vector for r in found)).reshape(-1, vectors.shape[1]))


def nearest(vectors: DataFrame, queries, k: int = 10, recall: float = 0.98, sample: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (id, vector) to each row where ``queries`` holds, itself left out.

    Returns query_id, rank, id and score, the Euclidean distance in double precision; ties go to the
    smaller id.  The codes are learned from about ``sample`` rows; the search reaches as far as
    ``recall`` of the true neighbours of a few of them need.  Vectors that are null, zero, not finite or of
    an unusual length take no part.
    """
    spark = vectors.sparkSession
    schema = "query_id long, id long, score double"
    usable = vectors.where(_usable("vector"))
    lengths = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.sum(queries.cast("int")).alias("asked"))
    width, total, asked = lengths.orderBy(F.desc("rows"), "n").first() or (0, 0, 0)
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    usable = usable.where(F.size("vector") == width)
    drawn = usable.where(F.pmod(F.xxhash64("id", F.lit("codes")), F.lit(1_000_000)) < 1e6 * sample / total).select("id", "vector").collect()
    learned = np.array([r.vector for r in drawn], float).reshape(-1, width)
    rows = kept(_blocks(usable, ROW_BLOCK, total, "row"))
    model = Codes.learn(learned if len(learned) else np.zeros((1, width)))
    # Copies of one vector say no more than one of them.
    some = np.random.default_rng(0).permutation(np.unique(learned, axis=0, return_index=True)[1])[:ASKED_TO_LEARN]
    model.fit(*_neighbours(rows, np.array([r.id for r in drawn], np.int64)[some], learned[some], k), recall)
    codes = spark.sparkContext.broadcast(model)

    # Each block of queries is sent to every block of rows.
    asked_blocks = _blocks(usable.where(queries), QUERY_BLOCK, asked, "query").withColumn(
        "row_block", F.explode(F.sequence(F.lit(0), F.lit(-(-total // ROW_BLOCK) - 1)).cast("array<long>")))

    def search(pair: pa.Table) -> pa.Table:
        model, out = codes.value, []
        for r in pair.to_pylist():
            ids, query_ids = (np.frombuffer(r[c], np.int64) for c in ("row_ids", "query_ids"))
            x, q = (np.frombuffer(r[c]).reshape(-1, width) for c in ("row_vectors", "query_vectors"))
            index = Index(model.encode(x), model.full_words)
            for query, vector, code in zip(query_ids, q, model.encode(q), strict=True):
                near = index.within(code, model.reach, model.radius, k + 1)
                near = near[ids[near] != query]
                between = x[near] - vector
                apart = np.sqrt(np.square(between, out=between).sum(axis=1))
                best = np.lexsort((ids[near], apart))[:k]
                out.append((np.full(len(best), query), ids[near][best], apart[best]))
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], names=["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (asked_blocks.join(rows, "row_block").groupBy("row_block", "query_block").applyInArrow(search, schema)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
