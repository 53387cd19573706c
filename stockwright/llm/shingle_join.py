"""Exact Jaccard similarity join of texts on their word shingles, and its components.

Small sets are matched by enumerating their subsets: two similar small sets have a
subset in common that is nearly as large as either.  The number of subsets explodes
with the size, so large sets are matched through inverted lists instead, of their
lightest shingles only: two similar sets must meet in one of those.  The boundary is
where enumerating starts to cost more than scanning.  Light means rare in the corpus,
by a fixed table of counts; shingles of passages that many texts share are heavy and
stay out of the lists.

No list is expanded into all its pairs.  Each text is first compared with the head of
its lists, the text with the fewest lighter shingles; then only texts of the same list
that are still in different components, and could be similar by their sizes, positions
and unshared shingles, are compared with one another.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import discard, kept
from .text_arrays import mixed, releasing, slices, word_hashes

SLOTS_LOG2 = 18
SMALL_MOST = 24
#: Bytes of text looked at together; the working arrays take some fifty times as much.
SLICE_BYTES = 1 << 18
_RADIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(part: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a slice, sorted by text and hash, and their rows."""
    word, row = word_hashes(part)
    size = np.bincount(row, minlength=len(part))
    start = np.cumsum(size) - size
    h = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for j in range(words):
        h = (h + word[j:len(h) + j]) * _RADIX
    whole = row[:len(h)] == row[words - 1:] if len(h) else np.zeros(0, bool)
    hashes, rows = [mixed(h[whole])], [row[:len(h)][whole]]
    for r in np.flatnonzero((size > 0) & (size < words)):
        short = np.full(1, size[r], np.uint64)
        for w in word[start[r]:start[r] + size[r]]:
            short = (short + w) * _RADIX
        hashes.append(mixed(short ^ _RADIX))
        rows.append(np.array([r]))
    h, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.argsort(h)
    order = order[np.argsort(rows[order], kind="stable")]
    h, rows = h[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (rows[1:] != rows[:-1])
    return h[new], rows[new]


def _slot(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)


def _weights(documents: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """How many texts' shingles fall into each slot of a fixed table, and how many small sets have each size."""
    chunk = 1 << (SLOTS_LOG2 - 6)

    def count(batches):
        slots, sizes = np.zeros(1 << SLOTS_LOG2, np.int64), np.zeros(chunk, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0), SLICE_BYTES):
                h, rows = shingle_sets(part, words)
                slots += np.bincount(_slot(h), minlength=len(slots))
                sizes += np.bincount(np.minimum(np.bincount(rows, minlength=len(part)), SMALL_MOST + 1), minlength=chunk)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(65)), pa.array([x.tobytes() for x in (*slots.reshape(64, chunk), sizes)], pa.binary())],
            names=["chunk", "counts"])

    def add(key, table):
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table.column("counts"))
        return pa.table({"chunk": [key[0].as_py()], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = (documents.select("text").mapInArrow(releasing(count), "chunk long, counts binary")
            .groupBy("chunk").applyInArrow(add, "chunk long, counts binary").collect())
    found = {r["chunk"]: np.frombuffer(r["counts"], np.int64) for r in rows}
    none = np.zeros(chunk, np.int64)
    return np.concatenate([found.get(i, none) for i in range(64)]), found.get(64, none)


def _missing(n: int, percent: int) -> int:
    """Most elements that a set of ``n`` may have outside of a similar one."""
    return n - -(-percent * n // 100)


def _boundary(sizes: np.ndarray, slots: np.ndarray, percent: int) -> int:
    """Largest size of sets whose subsets are enumerated, by the least total cost.

    Enumerating costs a row per subset; a list's row also costs the rows it meets,
    which grow with the unevenness of the shingles' counts.
    """
    lists = 1 + float((slots * slots).sum() / max(1, slots.sum())) / max(1.0, float(slots.mean()))
    cost, best = 0.0, (0.0, 0)
    for n in range(1, SMALL_MOST + 1):
        away = _missing(n, percent)
        cost += sizes[n] * (sum(comb(n, k) for k in range(away + 1)) - (away + 1) * lists)
        best = min(best, (cost, n))
    return max(1, best[1])


def _profiles(weights: np.ndarray, boundary: int, words: int, percent: int):
    """Rows (doc_id, size, digests, listed, keys): the keys under which each set is to be found.

    The first ``listed`` keys are its lightest shingles, lightest first; the others its subsets.
    """
    def profile(batches):
        for batch in batches:
            for lo, part in slices(batch.column(1), SLICE_BYTES):
                h, rows = shingle_sets(part, words)
                n = np.bincount(rows, minlength=len(part))
                start = np.cumsum(n) - n
                some = np.flatnonzero(n)
                twice = mixed(h ^ _RADIX)
                one, two = np.zeros(len(part), np.uint64), np.zeros(len(part), np.uint64)
                if len(some):
                    one[some], two[some] = np.add.reduceat(h, start[some]), np.add.reduceat(twice, start[some])
                order = np.argsort((weights[_slot(h)].astype(np.uint64) << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF)),
                                   kind="stable")
                order = order[np.argsort(rows[order], kind="stable")]
                least = -(-percent * n // 100)
                listed = np.where(100 * n > percent * boundary, n - least + 1, 0)
                place = np.arange(len(h)) - start[rows]
                light = h[order][place < listed[rows]]
                keys, count = [], listed.copy()
                cuts = np.cumsum(listed)
                small = (n > 0) & (n <= boundary)
                for r in range(len(part)):
                    keys.append(light[cuts[r] - listed[r]:cuts[r]])
                    if small[r]:
                        own = h[start[r]:start[r] + n[r]]
                        gone = [(k, sum(int(own[i]) for i in some_of)) for k in range(n[r] - least[r] + 1)
                                for some_of in combinations(range(n[r]), k)]
                        whole = sum(map(int, own)) + int(n[r])
                        subsets = [(whole - lost - k) % (1 << 64) for k, lost in gone]
                        keys.append(mixed(np.array(subsets, np.uint64) ^ _RADIX))
                        count[r] += len(subsets)
                flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, len(part)), pa.array(n), pa.array(one.view(np.int64)),
                     pa.array(two.view(np.int64)), pa.array(listed.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(count))), pa.int32()), pa.array(flat))],
                    names=["doc_id", "size", "one", "two", "listed", "keys"])
    return profile


class _Filter:
    """A bit table that holds all of some longs, and few others: 16 bits for each, up to 32 MB in all."""

    def __init__(self, ids: DataFrame):
        self.bits = min(28, max(20, (16 * ids.count()).bit_length()))
        at = F.shiftrightunsigned(F.xxhash64("id"), 64 - self.bits)
        rows = (ids.select(F.shiftright(at, 6).cast("int").alias("word"), at.bitwiseAND(63).cast("int").alias("bit"))
                .select("word", F.expr("shiftleft(1L, bit)").alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        table = np.zeros(1 << (self.bits - 6), np.uint64)
        table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
        self.table = ids.sparkSession.sparkContext.broadcast(table)

    def place(self, column: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - self.bits)


def _holds(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1


def _kept_places(table, at: int):
    """Only the rows whose place, column ``at``, is set in the broadcast table."""
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_holds(table.value, batch.column(at).to_numpy())))
    return keep


def _sets_of(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The shingle sets (id, shingles) of the documents with the given ids, and perhaps of some others."""
    chosen = _Filter(ids)
    table = chosen.table

    def collect(batches):
        for batch in _kept_places(table, 2)(batches):
            for lo, part in slices(batch.column(1), SLICE_BYTES):
                h, rows = shingle_sets(part, words)
                cuts = np.searchsorted(rows, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, len(part)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(h.view(np.int64)))],
                    names=["id", "shingles"])

    return kept(documents.select("doc_id", "text", chosen.place("doc_id"))
                .mapInArrow(releasing(collect), "id long, shingles array<long>"))


def _similar(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really are similar, as edges."""
    pairs = kept(pairs)
    sets = _sets_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), words)
    both = F.size(F.array_intersect("one", "two"))
    edges = kept(pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("two")), "b")
                 .where(100 * both >= percent * (F.size("one") + F.size("two") - both))
                 .select(F.col("a").alias("src"), F.col("b").alias("dst")))
    discard(pairs, sets)
    return edges


def _possible(percent: int) -> Column:
    """Whether two members of a list can be similar: enough is left after what they cannot share.

    Neither shares the shingles before their first common one.  Listed shingles that no
    other text lists count against the larger set only: a larger partner may hold such a
    shingle without listing it, because lighter ones fill its list.
    """
    def left(one: str, other: str) -> Column:
        size, pos = F.col(f"{one}_size"), F.col(f"{one}_pos")
        return size - F.when(size >= F.col(f"{other}_size"), F.greatest(pos, f"{one}_alone")).otherwise(pos)
    return F.least(left("a", "b"), left("b", "a")) * (100 + percent) >= percent * (F.col("a_size") + F.col("b_size"))


def similar_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents (doc_id, text) grouped by chains of similar texts: doc_id, n_shingles, component_id.

    Two texts are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent``.  Words are split at ASCII white space, A-Z as a-z; a
    text of fewer words is one shingle.  component_id is the smallest doc_id in reach.
    Null and empty texts have no shingles and stay alone.  doc_id must be a unique long.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    slots, small = _weights(documents, words)
    profiles = kept(documents.mapInArrow(
        releasing(_profiles(slots, _boundary(small, slots, percent), words, percent)),
        "doc_id long, size long, one long, two long, listed int, keys array<long>"))
    # Equal sets: one text stands for all.
    first = (profiles.where("size > 0").groupBy("one", "two", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    copies = kept(profiles.join(first, ["one", "two", "size"]).where("doc_id != first").select("doc_id", "first"))

    # Most shingles are listed once and link nothing: they are counted, and then left out.
    repeated = kept(profiles.select(F.explode("keys").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
                    .where("n > 1").select("id"))
    chosen = _Filter(repeated)
    discard(repeated)
    listed = profiles.select("doc_id", F.col("size").cast("int").alias("size"), "listed", F.posexplode("keys").alias("pos", "key"))
    listed = listed.select("doc_id", "size", F.when(F.col("pos") < F.col("listed"), F.col("pos")).otherwise(-1).alias("pos"),
                           "key", chosen.place("key").alias("at"))
    listed = kept(listed.mapInArrow(releasing(_kept_places(chosen.table, 4)), listed.schema).drop("at")
                  .join(copies, "doc_id", "left_anti"))
    heads = (listed.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("pos", "doc_id", "size")).alias("head"))
             .where("n > 1").drop("n"))
    shared = listed.join(heads, "key")
    alone = (shared.where("pos >= 0").groupBy("doc_id").agg(F.count("*").alias("met"))
             .join(profiles.select("doc_id", "listed"), "doc_id").select("doc_id", (F.col("listed") - F.col("met")).alias("alone")))
    # Sets that meet in a subset need not both have a list, so there the lists tell nothing.
    alone = kept(alone)
    sizes = kept(profiles.select("doc_id", F.col("size").alias("n_shingles")))
    discard(profiles)
    shared = kept(shared.join(alone, "doc_id", "left")
                  .withColumn("alone", F.when(F.col("pos") >= 0, F.col("alone")).otherwise(0).cast("int"))
                  .withColumn("pos", F.greatest("pos", F.lit(0))))
    discard(listed, alone)
    with_head = (shared.select(F.col("doc_id").alias("a"), F.col("size").alias("a_size"), F.col("pos").alias("a_pos"),
                               F.col("alone").alias("a_alone"), F.col("head.doc_id").alias("b"), F.col("head.size").alias("b_size"),
                               F.greatest("head.pos", F.lit(0)).alias("b_pos"), F.lit(0).alias("b_alone"))
                 .where("a != b").where(_possible(percent)).select("a", "b").distinct())
    near = _similar(with_head, documents, words, percent)
    known = components(near)

    members = (shared.join(known, shared["doc_id"] == known["node"], "left")
               .select("key", "doc_id", "size", "pos", "alone", F.coalesce("component", "doc_id").alias("component")))
    mixed_lists = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("key"))
    open_members = kept(members.join(mixed_lists, "key"))
    discard(shared)
    a, b = (open_members.select("key", *(F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "size", "pos", "alone", "component"))) for side in "ab")
    across = (a.join(b, "key").where("a_doc_id < b_doc_id and a_component != b_component").where(_possible(percent))
              .select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct())
    more = _similar(across, documents, words, percent)
    discard(open_members)
    links = near.unionByName(more).unionByName(copies.select(F.col("doc_id").alias("src"), F.col("first").alias("dst")))
    found = components(links)
    return (sizes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
