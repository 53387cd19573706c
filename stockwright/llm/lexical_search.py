"""Ranked search by words, with bit-sliced signatures that tell which documents need scoring.

Documents are indexed in blocks.  The signature of a block is a matrix of bits with one
column per document; a word that occurs in a document sets its column in a few rows chosen
by hashing, and further rows if it occurs more often.  The rows of a query's words, ANDed
and summed with the words' weights, therefore never fall short of a document's score.  Only
documents whose bound reaches the best scores found so far are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import kept
from .text_arrays import mixed, slices, word_hashes

#: ASCII characters other than letters and digits part words; all others belong to them.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())

#: Text in a block, in bytes.
BLOCK_BYTES = 2 << 20
#: Rows that a word sets at each level.
HASHES = 3
#: Times a word must occur in a document to reach each level.
LEVELS = np.array([1, 2, 4])
#: Query words looked for in one pass over the documents; more queries take more passes.
PASS_WORDS = 1 << 22

_INDEX = ("doc_id array<long>, n array<long>, ends array<long>, word array<int>, times array<int>, "
          "n_rows int, signature binary, texts long, words long")


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, part in slices(batch.column("text")):
            words, rows = word_hashes(part, SEPARATORS)
            yield pa.record_batch({"item_id": batch.column("item_id").take(pa.array(rows + start)),
                                   "word": pa.array(words.view(np.int64))})


def _rows(words: np.ndarray, level: np.ndarray | int, n_rows: int) -> np.ndarray:
    """Signature rows of words at a level: one column for each hash."""
    seed = mixed(words.astype(np.uint64) * np.uint64(len(LEVELS)) + np.asarray(level, np.uint64))
    return np.stack([mixed(seed + np.uint64(i)) % np.uint64(n_rows) for i in range(HASHES)], axis=-1).astype(np.int64)


def _signature(document: np.ndarray, word: np.ndarray, times: np.ndarray, documents: int) -> tuple[int, np.ndarray]:
    """Bits of a block, packed by eight documents, with at most about a third of them set."""
    levels = [times >= t for t in LEVELS]
    entries = HASHES * sum(int(at.sum()) for at in levels)
    n_rows = 1 << max(6, int(np.ceil(np.log2(max(1, 2.5 * entries / max(1, documents))))))
    bits = np.zeros((n_rows, documents), bool)
    for level, at in enumerate(levels):
        bits[_rows(word[at], level, n_rows), document[at][:, None]] = True
    return n_rows, np.packbits(bits, axis=1, bitorder="little")


def _index(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents, their lengths, the ``known`` words in them, and the signature."""
    for batch in batches:
        for start, part in slices(batch.column("text"), BLOCK_BYTES):
            words, rows = word_hashes(part, SEPARATORS)
            n = np.bincount(rows, minlength=len(part))
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            asked = known[place] == words
            found, times = np.unique(rows[asked] * len(known) + place[asked], return_counts=True)
            document, word = found // len(known), found % len(known)
            n_rows, signature = _signature(document, word, times, len(part))
            row = {"doc_id": batch.column("doc_id").slice(start, len(part)), "n": n,
                   "ends": np.cumsum(np.bincount(document, minlength=len(part))), "word": word.astype(np.int32),
                   "times": times.astype(np.int32)}
            lists = {name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for name, v in row.items()}
            yield pa.record_batch(lists | {
                "n_rows": pa.array([n_rows], pa.int32()), "signature": pa.array([signature.tobytes()]),
                "texts": pa.array([int(np.count_nonzero(n))]), "words": pa.array([int(n.sum())])})


def _impact(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a word adds to a score, per unit of weight; never less for more occurrences."""
    return 1_000_000_000 * times // (1000 * times + 20 * m)


class Ranking:
    """The best documents for each query among those seen so far."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, texts: int, words: int, top: int):
        self.queries, self.weights, self.texts, self.words, self.top = queries, weights, texts, words, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        self.scored = 0

    def _bounds(self, query: np.ndarray, signature: np.ndarray, caps: np.ndarray) -> np.ndarray:
        """For each document of a block, a score that it can't exceed."""
        rows = _rows(np.repeat(query, len(LEVELS)), np.tile(np.arange(len(LEVELS)), len(query)), len(signature))
        present = np.bitwise_and.reduce(signature[rows], axis=1)
        bits = np.unpackbits(present, axis=1, count=caps.shape[1], bitorder="little").reshape(len(query), -1)
        sums = self.weights[query].astype(float) @ bits
        return (sums.astype(np.int64).reshape(caps.shape) * caps).sum(axis=0)

    def add(self, block: dict) -> None:
        doc_id, n, ends, word, times = (block[c].values for c in ("doc_id", "n", "ends", "word", "times"))
        named = pc.is_valid(doc_id).to_numpy(zero_copy_only=False)
        doc_id, n, ends, word, times = (v.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                                        for v in (doc_id, n, ends, word, times))
        signature = np.frombuffer(block["signature"].as_py(), np.uint8).reshape(block["n_rows"].as_py(), -1)
        begins = np.concatenate(([0], ends[:-1]))
        m = 50 + 50 * n * self.texts // max(1, self.words)
        impact = _impact(times, np.repeat(m, ends - begins))
        most = np.ones(len(n), np.int64)
        held = ends > begins
        if len(times):
            most[held] = np.maximum.reduceat(times, begins[held])
        # Up to the next level a word adds at most what it does just below it.
        limits = np.stack([_impact(np.minimum(most, t), m) for t in (*(LEVELS[1:] - 1), most)])
        caps = np.diff(limits, axis=0, prepend=0)
        weight = np.zeros(len(self.weights), np.int64)

        def scores(documents: np.ndarray) -> np.ndarray:
            self.scored += len(documents)
            sizes = ends[documents] - begins[documents]
            first = np.cumsum(sizes) - sizes
            entries = np.arange(sizes.sum()) + np.repeat(begins[documents] - first, sizes)
            return np.add.reduceat(weight[word[entries]] * impact[entries], first)

        for q, query in enumerate(self.queries):
            if not len(query):
                continue
            bounds = np.where(named & held, self._bounds(query, signature, caps), 0)
            weight[query] = self.weights[query]
            likely = np.argsort(-bounds, kind="stable")
            for documents in (likely[:self.top], likely[self.top:]):
                ids, found = self.best[q]
                least = found[-1] if len(found) == self.top else 1
                documents = documents[bounds[documents] >= least]
                if len(documents):
                    ids, found = np.concatenate((ids, doc_id[documents])), np.concatenate((found, scores(documents)))
                    order = np.lexsort((ids, -found))[:self.top]
                    order = order[found[order] > 0]
                    self.best[q] = ids[order], found[order]
            weight[query] = 0


def _ranked(batches: Iterator[pa.RecordBatch], *settings) -> Iterator[pa.RecordBatch]:
    ranking = Ranking(*settings)
    for batch in batches:
        for i in range(len(batch)):
            ranking.add({name: batch.column(name)[i] for name in batch.schema.names})
    for q, (ids, found) in enumerate(ranking.best):
        if len(ids):
            yield pa.record_batch({"query": pa.array(np.full(len(ids), q)), "doc_id": pa.array(ids), "score": pa.array(found)})


def _search(docs: DataFrame, asked: pa.Table, top: int) -> DataFrame:
    """Best documents for the items of ``asked``: one row per item and distinct word."""
    spark = docs.sparkSession
    items = asked["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    known, word = np.unique(asked["word"].to_numpy().view(np.uint64), return_inverse=True)
    of_item = np.argsort(items.indices.to_numpy(), kind="stable")
    queries = np.split(word[of_item], np.cumsum(np.bincount(items.indices.to_numpy()))[:-1])

    index = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                 .mapInArrow(lambda batches: _index(batches, known), _INDEX))
    texts, words = index.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    held = index.select(F.explode("word").alias("word")).groupBy("word").count().toArrow()
    frequency = np.zeros(len(known), np.int64)
    frequency[held["word"].to_numpy()] = held["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * texts + 2) / (2 * frequency + 1))).astype(np.int64)

    found = index.drop("texts", "words").mapInArrow(
        lambda batches: _ranked(batches, queries, weights, texts, words, top), "query long, doc_id long, score long")
    ids = spark.createDataFrame(pa.table({"query": np.arange(len(queries)), "item_id": items.dictionary}))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(ids, "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents for each item, by the words they share.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other columns
    are ignored.  A word is a run of letters, digits and non-ASCII characters, A-Z in lower case.
    With N documents that have words, L words in them, df documents that hold a word, and
    m = 50 + 50 n N div L for a document of n words, a word that occurs tf times in it adds
    floor(1000 ln((2N+2)/(2df+1))) * (10^9 tf div (1000 tf + 20 m)).  Returns ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; of equal scores the smaller doc_id comes first.

    Null texts have no words, and items without words no results.  Rows with one item_id are one
    item.  Documents without a doc_id are counted but never returned; repeated rows are
    separate documents.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    asked = kept(items.select("item_id", "text").mapInArrow(_query_words, f"item_id {id_type}, word long").distinct())
    passes = -(-asked.count() // PASS_WORDS)
    result = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()
        if len(part):
            result = result.unionByName(_search(docs, part, top))
    return result
