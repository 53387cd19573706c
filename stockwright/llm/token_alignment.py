"""Which tokens of two tokenizers stand for the same bytes, counted over a corpus.

The index is inverted: per pair of token ids it keeps a bitmap of the documents in which
the two overlap, one per block of documents.  Further bitmaps (planes) hold the binary
digits of how often they do so in each document.  Population counts of the merged bitmaps
give every pair's documents and links.  The scores then go back along the same bitmaps to
the documents.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import kept
from .text_arrays import slices, utf8

#: How byte-level vocabularies cut a text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts tokenized at a time, in bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
#: A block ends at the first of these.
BLOCK_SLICES = 4
BLOCK_DOCUMENTS = 1 << 12
_CELLS = BLOCK_DOCUMENTS // 8

#: A non-zero byte of a bitmap: its place (plane times cells, plus cell) and its eight documents.
_CELL = np.dtype([("place", "<u2"), ("documents", "u1")])

INDEX = ("block long, pair long, n_docs long, n_links long, bitmap binary, position int, "
         "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, to the byte.

    Printable Latin-1 characters stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


def _joined(words: pa.Array, picks: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The picked byte strings written one after another, and where each begins."""
    taken = words.take(pa.array(picks))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[:len(picks) + 1]
    return memoryview(taken.buffers()[2] or b"").cast("B"), offsets


@dataclass(frozen=True)
class ByteLevel:
    """A byte-level BPE vocabulary file; its special tokens are ordinary text."""

    path: str

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        with open(self.path, encoding="utf-8") as f:
            content = json.load(f)
        model, letters = content["model"], _byte_letters()
        special = {t["content"] for t in content["added_tokens"]}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{self.path}: ids don't follow the order of merges")
        return {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in special}

    @cached_property
    def _encoding(self):
        import tiktoken
        return tiktoken.Encoding("byte-level", pat_str=PRETOKENS, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def token_bytes(self) -> list[bytes]:
        by_id = {i: t for t, i in self._ranks.items()}
        return [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece model; it adds the space in front of a text itself."""

    path: str

    @cached_property
    def _model(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_file=self.path)

    @cached_property
    def token_bytes(self) -> list[bytes]:
        m = self._model
        return [bytes([int(m.id_to_piece(i)[1:-1], 16)]) if m.is_byte(i) else
                m.id_to_piece(i).replace("▁", " ").encode() for i in range(m.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Aligner:
    """Cuts texts with two vocabularies and finds which tokens overlap."""

    def __init__(self, a: ByteLevel, b: Pieces):
        self.a, self.b = a, b
        self.size_b = len(b.token_bytes)
        self._lengths = [np.array([len(t) for t in v.token_bytes], np.int64) for v in (a, b)]
        self._bytes = [_strings(v.token_bytes) for v in (a, b)]
        # Ids in decimal with what follows them: another token of the group, or its end.
        self._written = _strings([b"%d%s" % (i, after) for v, end in ((a, b"|"), (b, b";"))
                                  for after in (b",", end) for i in range(len(v.token_bytes))])

    def _tokens(self, side: int, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts, how many each has, and whether they spell it."""
        found = (self.a, self.b)[side].encode(texts)
        counts = np.array([len(t) for t in found], np.int64)
        ids = (np.concatenate(found).astype(np.int64) if side == 0 and found else
               np.fromiter(chain.from_iterable(found), np.int64, counts.sum()))
        spelled, offsets = _joined(self._bytes[side], ids)
        bounds = offsets[np.concatenate(([0], np.cumsum(counts)))]
        right = np.array([spelled[lo:hi] == b" " + t.encode() for lo, hi, t in zip(bounds[:-1], bounds[1:], texts)], bool)
        return ids, counts, right

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Pair and text of every link, token and group counts of every text, and its groups' digest.

        Every text must have characters.
        """
        n = len(texts)
        (a, n_a, spells_a), (b, n_b, spells_b) = self._tokens(0, texts), self._tokens(1, texts)
        whole = spells_a & spells_b
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole
        end_a, end_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        size = int(end_a[-1]) + 1 if len(end_a) else 1
        ends = np.zeros((2, size), bool)
        ends[0, end_a], ends[1, end_b] = True, True

        # Between two neighbouring ends lies a piece of exactly one token of each side: one link.
        links = np.flatnonzero(ends[0] | ends[1])
        past = np.cumsum(ends, axis=1, dtype=np.int32)
        of_a = past[0, links] - ends[0, links]
        pairs = a[of_a] * self.size_b + b[past[1, links] - ends[1, links]]
        text_of_a = np.repeat(np.arange(n), n_a)

        common = ends[0] & ends[1]
        last_a, last_b = common[end_a], common[end_b]
        n_groups = np.bincount(text_of_a[last_a], minlength=n)
        digests = self._digests(a, b, last_a, last_b, n_a, n_b)
        return pairs, text_of_a[of_a], np.stack([n_a, n_b, n_groups]), digests

    def _digests(self, a, b, last_a, last_b, n_a, n_b) -> list[str]:
        """SHA-256 of each text's groups, written ``a,a|b;a|b,b``; empty without tokens."""
        if not len(a):
            return [""] * len(n_a)
        group_a = np.cumsum(last_a) - last_a
        group_b = np.cumsum(last_b) - last_b
        before_a = np.concatenate(([0], np.cumsum(np.bincount(group_a))))
        before_b = np.concatenate(([0], np.cumsum(np.bincount(group_b))))
        at_a = np.arange(len(a)) + before_b[group_a]
        at_b = np.arange(len(b)) + before_a[group_b + 1]
        order = np.empty(len(a) + len(b), np.int64)
        size_a = len(self._written) // 2 - self.size_b
        order[at_a] = a + last_a * size_a
        order[at_b] = b + last_b * self.size_b + 2 * size_a
        spelled, offsets = _joined(self._written, order)
        bounds = offsets[np.concatenate(([0], np.cumsum(n_a + n_b)))]
        return [hashlib.sha256(spelled[lo:hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """One per worker process."""
    return Aligner(ByteLevel(byte_level_file), Pieces(piece_file))


def _grouped(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def _bitmaps(keys: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """Bitmaps of a block, per pair, from its distinct (pair, document) keys and their number of links."""
    keys, times = _summed(keys, times)
    pair, position = keys // BLOCK_DOCUMENTS, keys % BLOCK_DOCUMENTS
    places, documents = [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        has = (times >> plane) & 1 == 1
        cell = pair[has] * (64 * _CELLS) + plane * _CELLS + position[has] // 8
        first = _grouped(cell)
        places.append(cell[first])
        documents.append(np.bitwise_or.reduceat(np.left_shift(1, position[has] % 8).astype(np.uint8), first))
    places = np.concatenate(places) if places else np.zeros(0, np.int64)
    documents = np.concatenate(documents) if documents else np.zeros(0, np.uint8)
    order = np.argsort(places, kind="stable")
    places, documents = places[order], documents[order]
    cells = np.empty(len(places), _CELL)
    cells["place"], cells["documents"] = places % (64 * _CELLS), documents
    owner = places // (64 * _CELLS)
    first = _grouped(owner)
    offsets = np.append(first, len(cells)).astype(np.int32) * _CELL.itemsize
    ones = np.bitwise_count(documents).astype(np.int64)
    links = np.add.reduceat(ones << (cells["place"] // _CELLS), first) if len(first) else ones
    # A document counts once however many planes it is in.
    any_plane = _grouped(pair * _CELLS + position // 8)
    seen = np.bitwise_or.reduceat(np.left_shift(1, position % 8).astype(np.uint8), any_plane) if len(pair) else ones
    n_docs = np.add.reduceat(np.bitwise_count(seen).astype(np.int64), _grouped(pair[any_plane])) if len(pair) else ones
    return {"pair": pa.array(owner[first]), "n_docs": pa.array(n_docs), "n_links": pa.array(links),
            "bitmap": pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(cells)])}


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = _grouped(keys)
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def _batch(schema: pa.Schema, rows: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema],
                           schema=schema)


def _index_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in INDEX.split(", "))])


def _build(batches: Iterator[pa.RecordBatch], byte_level_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """Rows of the index: one per document, and one per pair and block with its bitmap."""
    aligner, schema = _aligner(byte_level_file, piece_file), _index_schema()
    block = TaskContext.get().partitionId() << 32
    keys, times, filled, n_slices = [], [], 0, 0

    def closed() -> pa.RecordBatch:
        columns = _bitmaps(np.concatenate(keys), np.concatenate(times))
        rows = len(columns["pair"])
        return _batch(schema, rows, columns | {"block": pa.array(np.full(rows, block))})

    for batch in batches:
        for start, part in slices(batch.column("text"), SLICE_BYTES):
            for lo in range(0, len(part), BLOCK_DOCUMENTS):
                texts = part.slice(lo, BLOCK_DOCUMENTS)
                if filled + len(texts) > BLOCK_DOCUMENTS or n_slices >= BLOCK_SLICES:
                    yield closed()
                    block, keys, times, filled, n_slices = block + 1, [], [], 0, 0
                _, offsets = utf8(texts)
                with_text = np.flatnonzero(np.diff(offsets))
                pairs, rows, counts, digests = aligner.align(texts.take(pa.array(with_text)).to_pylist())
                found, n = np.unique(pairs * BLOCK_DOCUMENTS + filled + with_text[rows], return_counts=True)
                keys.append(found)
                times.append(n)
                every = np.zeros((3, len(texts)), np.int64)
                every[:, with_text] = counts
                shas = np.full(len(texts), "", object)
                shas[with_text] = digests
                yield _batch(schema, len(texts), {
                    "block": pa.array(np.full(len(texts), block)), "position": pa.array(np.arange(filled, filled + len(texts))),
                    "doc_id": batch.column("doc_id").slice(start + lo, len(texts)),
                    "n_a": pa.array(every[0]), "n_b": pa.array(every[1]), "n_groups": pa.array(every[2]),
                    "groups_sha256": pa.array(shas, pa.string())})
                filled, n_slices = filled + len(texts), n_slices + 1
    if keys:
        yield closed()


def index(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text), written to the shared folder.

    Rows with a ``pair`` hold its bitmap for one block of documents, the others one document.
    """
    return kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInArrow(lambda batches: _build(batches, byte_level_file, piece_file), INDEX))


def pair_counts(built: DataFrame, size_b: int) -> DataFrame:
    """Documents and links of every pair of token ids, and whether no pair of its second id has more links."""
    pairs = (built.where("pair is not null").groupBy("pair")
             .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
             .withColumn("id_b", F.col("pair") % size_b))
    most = pairs.groupBy("id_b").agg(F.max("n_links").alias("most"))
    return pairs.join(most, "id_b").select(
        "pair", F.expr(f"pair div {size_b}").alias("id_a"), "id_b", "n_docs", "n_links",
        (F.col("n_links") == F.col("most")).alias("best"))


def _returned(built: pa.Table, scores: pa.Table) -> pa.Table:
    """Documents of one block with what the scores of their links add up to."""
    rows = built.filter(pc.is_valid(built["position"]))
    postings = built.filter(pc.is_valid(built["pair"]))
    position = rows["position"].to_numpy()
    totals = np.zeros((3, BLOCK_DOCUMENTS), np.int64)
    if len(postings):
        bitmaps = postings["bitmap"].combine_chunks()
        cells = np.frombuffer(b"".join(bitmaps.to_pylist()), _CELL)
        sizes = pc.binary_length(bitmaps).to_numpy(zero_copy_only=False) // _CELL.itemsize
        pairs, order = postings["pair"].to_numpy(), np.argsort(scores["scored"].to_numpy())
        scored = order[np.searchsorted(scores["scored"].to_numpy(), pairs, sorter=order)]
        owner = np.repeat(scored, sizes)
        cell, bit = np.nonzero(np.unpackbits(cells["documents"][:, None], axis=1, bitorder="little"))
        place = cells["place"][cell].astype(np.int64)
        documents, times = place % _CELLS * 8 + bit, np.left_shift(1, place // _CELLS)
        np.add.at(totals[0], documents, times)
        np.add.at(totals[1], documents, times * scores["best"].to_numpy(zero_copy_only=False)[owner[cell]])
        np.add.at(totals[2], documents, times * scores["n_links"].to_numpy()[owner[cell]])
    n_links, n_best, count_sum = totals[:, position]
    return pa.table({"doc_id": rows["doc_id"], "n_a": rows["n_a"], "n_b": rows["n_b"], "n_groups": rows["n_groups"],
                     "n_links": n_links, "n_best": n_best, "count_sum": count_sum, "groups_sha256": rows["groups_sha256"]})


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Both vocabularies cut a space
    followed by the text.  A link is an occurrence of two tokens, one of each, that share bytes;
    a group is what lies between two places where tokens of both end.  Returns one row per input
    row: the number of tokens, groups and links, ``n_best`` (links to the first vocabulary's id
    that the second's id is linked with most often in the whole corpus, ties included),
    ``count_sum`` (the corpus counts of all its links) and a digest of the groups.

    A text that is null, empty, or not spelled by its own tokens has zeros and an empty digest.
    Repeated rows count as separate documents; a null doc_id is returned as it is.
    """
    built = index(docs, byte_level_file, piece_file)
    counts = kept(pair_counts(built, len(Pieces(piece_file).token_bytes)))
    places = built.where("pair is not null").select(F.col("block").alias("in_block"), F.col("pair").alias("scored"))
    scores = places.join(counts, F.col("scored") == F.col("pair")).select("in_block", "scored", "n_links", "best")
    return built.groupBy("block").cogroup(scores.groupBy("in_block")).applyInArrow(_returned, ALIGNED)
