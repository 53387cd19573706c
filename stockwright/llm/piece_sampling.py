"""Sampling distinct SentencePiece segmentations of a text, and decoding them.

All ways to cut a text into pieces of a vocabulary form a lattice.  Adding Gumbel
noise to the log-probability of every path and taking the k best gives k distinct
segmentations, drawn without replacement.  The search never lists the paths: the
best path under a node of the lattice is an ordinary sample from there, and the noisy
score of all paths that leave a found one at a given step has a known distribution.  So
the next segmentation always branches off where that score is highest.

The noise depends on the seed, the row's key and the place in the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from .text_arrays import SpanHashes, code_points, mixed, releasing, slices

SPACE = 0x2581
_TOP = 1 << 62
#: Texts cut at a time, in bytes.  Their lattices take about a thousand times as much.
SLICE_BYTES = 1 << 18
#: Log-probability of a path's beginning behind which leaving it is never scored.
FAR = -150.0


@dataclass
class Vocabulary:
    """The beginnings of all pieces as sorted hashes; where one is a whole piece, its id and log-weight.

    Bytes spell what no piece covers.
    """

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    first_byte: int
    byte_weight: float

    def __post_init__(self):
        self._first = np.searchsorted(self.hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))

    def find(self, h: np.ndarray) -> np.ndarray:
        """Where in ``hashes`` each hash is; any other place if it is not among them."""
        last = len(self.hashes) - 1
        i = np.minimum(self._first[h >> np.uint64(46)], last)
        behind = np.flatnonzero(self.hashes[i] < h)
        while len(behind):
            behind = behind[i[behind] < last]
            i[behind] += 1
            behind = behind[self.hashes[i[behind]] < h[behind]]
        return i

    @classmethod
    def load(cls, model_file: str, smoothing: float = 1.0) -> Vocabulary:
        """From a model whose pieces start words with a space mark and have none inside.

        Merge ranks are turned into weights by Zipf's law, ``rank ** -smoothing``: lower
        values make the samples more varied.
        """
        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in plain]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces must not span words")
        used = [i for i in every if model.is_byte(i)]
        ranks = np.array([min(-model.get_score(i), len(every)) for i in plain])
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        size = np.array([len(p) for p in pieces])
        starts = np.cumsum(size) - size
        piece = np.repeat(np.arange(len(pieces)), size)
        length = np.arange(len(codes)) - starts[piece] + 1
        every_beginning = SpanHashes(codes.astype(np.uint64) + np.uint64(1))(starts[piece], starts[piece] + length)
        whole = length == size[piece]
        # A beginning that is a piece itself comes first among its copies, and so is the one kept.
        order = np.lexsort((~whole, every_beginning))
        hashes, first = np.unique(every_beginning[order], return_index=True)
        piece, whole = piece[order][first], whole[order][first]
        return cls(hashes, np.where(whole, np.array(plain)[piece], -1).astype(np.int32),
                   np.where(whole, -smoothing * np.log(2 + ranks[piece]), -np.inf), int(size.max()),
                   used[0] if used else model.unk_id(), -smoothing * np.log(2.0 + len(every)))


@dataclass
class _Paths:
    """One segmentation per text: its steps in order, and the best score of what leaves it at each."""

    row: np.ndarray
    word: np.ndarray
    nth: np.ndarray
    place: np.ndarray
    piece: np.ndarray
    before: np.ndarray
    taken: np.ndarray
    leaving: np.ndarray


class Lattices:
    """The lattices of a slice of texts, one per distinct word; words start at space marks."""

    def __init__(self, part: pa.Array, keys: np.ndarray, vocabulary: Vocabulary):
        points, lengths = code_points(part)
        self.texts, some = len(part), lengths > 0
        codes = np.full(len(points) + int(some.sum()), SPACE, np.uint64)
        row = np.repeat(np.arange(len(part)), lengths)
        codes[np.arange(len(points)) + np.cumsum(some)[row]] = np.where(points == 32, SPACE, points)
        begins = (np.cumsum(lengths + some) - lengths - some)[some]
        mark = codes == SPACE
        start = mark.copy()
        start[1:] &= ~mark[:-1]
        start[begins] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(codes)) if len(starts) else starts
        self.row = np.flatnonzero(some)[np.searchsorted(begins, starts, side="right") - 1]
        self.first = np.searchsorted(self.row, np.arange(self.texts))
        self.noise = mixed(keys.astype(np.uint64))
        codes += np.uint64(1)
        _, one, self.kind = np.unique(SpanHashes(codes)(starts, ends), return_index=True, return_inverse=True)
        size = (ends - starts)[one]
        self.end = np.cumsum(size)
        self.begin = self.end - size
        # With a place added: the number of the word in its text, and of the place in the word.
        self._inside = (((np.arange(len(self.row)) - self.first[self.row]) << 24) - self.begin[self.kind]).astype(np.uint64)
        self.codes = codes[np.arange(size.sum()) + np.repeat(starts[one] - self.begin, size)]
        left = np.repeat(self.end, size) - np.arange(len(self.codes))
        self._weigh(left, *self._fitting(vocabulary, left))

    def _fitting(self, v: Vocabulary, left: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], int]:
        """By length, the places where pieces fit with their ids and weights; and the greatest length."""
        points = self.codes - np.uint64(1)
        self.bytes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        self.first_byte = v.first_byte
        # A single character always fits: one that is no piece is spelled in bytes.
        at, single, alone = np.arange(len(left)), np.full(len(left), -1, np.int32), (v.byte_weight * self.bytes).astype(np.float32)
        fitting, spans, here, width = [(1, at, single, alone)], SpanHashes(self.codes), at, 1
        for k in range(1, v.longest + 1):
            here = here[left[here] >= k]
            h = spans(here, here + k)
            i = v.find(h)
            known = np.flatnonzero(v.hashes[i] == h)
            here, i = here[known], i[known]
            if not len(here):
                break
            width = k
            whole = np.flatnonzero(v.ids[i] >= 0)
            start, i = here[whole], i[whole]
            if k == 1:
                single[start], alone[start] = v.ids[i], v.weights[i]
            else:
                fitting.append((k, start, v.ids[i], v.weights[i]))
        return fitting, width

    def _weigh(self, left: np.ndarray, fitting: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], width: int) -> None:
        """Lists the pieces that fit at each place, shortest first, with their chances.

        Places are ranked by how much of their word is left, so what follows a place is weighed before it.
        """
        n, at, count = len(left), np.arange(len(left)), np.zeros(len(left), np.int64)
        for _, start, _, _ in fitting:
            count[start] += 1
        order = np.argsort(left.astype(np.int16) if n and left.max() < 32768 else left, kind="stable")
        self._rank = np.empty(n, np.int64)
        self._rank[order] = at
        count = count[order]
        firsts = np.append(0, np.cumsum(count))
        free = firsts[self._rank]
        self.ids, self.length, weight = (np.empty(firsts[-1], t) for t in (np.int32, np.int64, np.float32))
        listed = []
        for k, start, ids, weights in fitting:
            to = free[start]
            self.ids[to], self.length[to], weight[to] = ids, k, weights
            free[start] = to + 1
            listed.append((start, to))
        self._last = free - 1
        # Total weight of all paths from each place to its word's end, from the ends backwards; 0 at the end.
        total, cuts = np.zeros(n + 1), np.cumsum(np.bincount(left)) if n else []
        following = np.repeat(order, count) + self.length
        following[self.length == np.repeat(left[order], count)] = n
        self._chances = np.zeros((n, width), np.float32)
        cell, every = np.repeat(at * width - 1, count) + self.length, self._chances.reshape(-1)
        for r in range(1, len(cuts)):
            lo, hi = cuts[r - 1], cuts[r]
            begin, stop = firsts[lo], firsts[hi]
            paths = total[following[begin:stop]] + weight[begin:stop]
            top = np.maximum.reduceat(paths, firsts[lo:hi] - begin)
            every[cell[begin:stop]] = np.exp((paths - np.repeat(top, count[lo:hi])).astype(np.float32))
            chances = self._chances[lo:hi, :min(r, width)]
            whole = chances.sum(axis=1)
            total[order[lo:hi]] = top + np.log(whole)
            chances /= whole[:, None]
        self.chance = every[cell]
        # Chance of all shorter pieces at the same place.
        self._below, self._whole = np.empty(len(weight), np.float32), np.zeros(n, np.float32)
        for start, to in listed:
            self._below[to] = below = self._whole[start]
            self._whole[start] = below + self.chance[to]
        self._most = np.nextafter(self._whole, np.float32(0))

    def _uniform(self, word: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
        """Numbers in (0, 1) for places of words, the same wherever the text stands."""
        h = mixed(mixed(self.noise + np.uint64(draw))[self.row[word]] ^ (self._inside[word] + place.view(np.uint64)))
        return ((h >> np.uint64(12)).view(np.int64) + 0.5) * 2.0 ** -52

    def _choose(self, place: np.ndarray, u: np.ndarray) -> np.ndarray:
        """A piece at each place, drawn by its chance."""
        # Rounded to single precision, the number drawn must stay below the whole.
        drawn = np.minimum((u * self._whole[place]).astype(np.float32), self._most[place])
        piece = self._last[place]
        above = np.flatnonzero(self._below[piece] > drawn)
        while len(above):
            piece[above] -= 1
            above = above[self._below[piece[above]] > drawn[above]]
        return piece

    def _choose_other(self, place: np.ndarray, u: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """A piece at each place, drawn by its chance among those not taken."""
        upto = np.cumsum(self._free(place, taken), axis=1)
        whole = upto[:, -1]
        drawn = np.minimum((u * whole).astype(np.float32), np.nextafter(whole, np.float32(0)))
        length, piece = 1 + np.argmax(upto > drawn[:, None], axis=1), self._last[place]
        while (longer := self.length[piece] > length).any():
            piece -= longer
        return piece

    def _free(self, place: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Chances by length of the pieces at each place that are not taken."""
        chances = self._chances.take(self._rank[place], axis=0)
        at = np.arange(len(place))
        while len(at):
            # The lowest of the bits left, as the exponent of a floating-point number.
            lowest = taken & -taken
            chances[at, np.frexp(lowest.astype(float))[1] - 1] = 0
            more = np.flatnonzero(taken != lowest)
            at, taken = at[more], (taken ^ lowest)[more]
        return chances

    def _walk(self, word: np.ndarray, nth: np.ndarray | int, place: np.ndarray, draw: int) -> list[np.ndarray]:
        """Samples the rest of each word from its ``nth`` step on: steps as word, number, place and piece."""
        steps = []
        end, nth = self.end[self.kind[word]], np.zeros(len(word), np.int64) + nth
        while True:
            more = place < end
            if not more.all():
                word, nth, place, end = word[more], nth[more], place[more], end[more]
            if not len(word):
                break
            piece = self._choose(place, self._uniform(word, place, draw))
            steps.append((word, nth, place, piece))
            place, nth = place + self.length[piece], nth + 1
        return [np.concatenate(x) for x in zip(*steps, strict=True)] if steps else [np.zeros(0, np.int64)] * 4

    def _score(self, p: _Paths, fresh: np.ndarray, best: np.ndarray, draw: int) -> None:
        """Noisy best scores of all that leaves the paths at their ``fresh`` steps, each below its text's ``best``.

        The noise has 52 bits and stays within 40, so steps behind ``FAR`` cannot come out best.
        """
        fresh = fresh[p.before[fresh] > FAR]
        word, place, row = p.word[fresh], p.place[fresh], p.row[fresh]
        mass = self._free(place, p.taken[fresh]).sum(axis=1)
        with np.errstate(divide="ignore"):
            free = p.before[fresh] + np.log(mass) - np.log(-np.log(self._uniform(word, place, draw)))
        p.leaving[fresh] = -np.logaddexp(-best[row], -free)

    def _paths(self, word: np.ndarray, nth: np.ndarray, place: np.ndarray, piece: np.ndarray) -> tuple[_Paths, np.ndarray]:
        count = np.bincount(word, minlength=len(self.row))
        at = (np.cumsum(count) - count)[word] + nth
        order = np.empty(len(at), np.int64)
        order[at] = np.arange(len(at))
        word, nth, place, piece = word[order], nth[order], place[order], piece[order]
        upto = np.append(0.0, np.cumsum(np.log(self.chance[piece], dtype=float)))
        starts = np.append(0, np.cumsum(count))[np.append(self.first, len(self.row))]
        before = upto[:-1] - np.repeat(upto[starts[:-1]], np.diff(starts))
        return (_Paths(self.row[word], word, nth, place, piece, before, np.int64(1) << (self.length[piece] - 1),
                       np.full(len(word), -np.inf)),
                upto[starts[1:]] - upto[starts[:-1]])

    def sample(self, k: int) -> tuple[list[tuple[_Paths, np.ndarray, np.ndarray]], np.ndarray]:
        """Up to ``k`` segmentations per text: paths, the texts that have one, log-probabilities; and the next score."""
        words = np.arange(len(self.row))
        u = ((mixed(self.noise + np.uint64(_TOP)) >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)
        best = -np.log(-np.log(u))
        paths, total = self._paths(*self._walk(words, 0, self.begin[self.kind], 0))
        self._score(paths, np.arange(len(paths.word)), best, 1)
        found = [(paths, np.ones(self.texts, bool), total)]
        for j in range(1, k + 1):
            # Of each text, the step of any path where the best remaining segmentation leaves it.
            top, source, step = np.full(self.texts, -np.inf), np.zeros(self.texts, int), np.zeros(self.texts, int)
            for i, (p, _, _) in enumerate(found):
                near = np.flatnonzero(p.leaving > -np.inf)
                leaving, new = p.leaving[near], np.flatnonzero(np.diff(p.row[near], prepend=-1))
                if len(near):
                    near = near[leaving == np.repeat(np.maximum.reduceat(leaving, new), np.diff(new, append=len(near)))]
                last = near[np.diff(p.row[near], append=-1) != 0]
                rows = p.row[last]
                better = p.leaving[last] > top[rows]
                rows, last = rows[better], last[better]
                top[rows], source[rows], step[rows] = p.leaving[last], i, last
            if j == k:
                return found, top
            live = top > -np.inf
            steps, turns = [], []
            for i, (p, _, _) in enumerate(found):
                rows = np.flatnonzero(live & (source == i))
                at = step[rows]
                word, place = p.word[at], p.place[at]
                piece = self._choose_other(place, self._uniform(word, place, 4 * j + 2), p.taken[at])
                p.taken[at] |= np.int64(1) << (self.length[piece] - 1)
                self._score(p, at, top, 4 * j + 3)
                turn = np.full(self.texts, -1)
                turn[rows] = at
                kept = np.flatnonzero(np.arange(len(p.word)) < turn[p.row])
                steps += [(p.word[kept], p.nth[kept], p.place[kept], p.piece[kept]), (word, p.nth[at], place, piece),
                          self._walk(word, p.nth[at] + 1, place + self.length[piece], 4 * j)]
                turns.append((rows, word, place))
            rows, word, place = (np.concatenate(x) for x in zip(*turns, strict=True))
            turn_word, turn_place = np.full(self.texts, _TOP), np.full(self.texts, -1)
            turn_word[rows], turn_place[rows] = word, place
            after = words[words > turn_word[self.row]]
            steps.append(self._walk(after, 0, self.begin[self.kind[after]], 4 * j))
            paths, total = self._paths(*(np.concatenate(x) for x in zip(*steps, strict=True)))
            # What left the older path before the turn still belongs to it.
            own = turn_word[paths.row]
            fresh = np.flatnonzero((paths.word > own) | (paths.word == own) & (paths.place > turn_place[paths.row]))
            self._score(paths, fresh, top, 4 * j + 1)
            found.append((paths, live, total))
        return found, np.full(self.texts, -np.inf)

    def pieces(self, p: _Paths) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts' paths one after another, and how many each text has."""
        ids = self.ids[p.piece]
        sizes, spelled = np.bincount(p.row, minlength=self.texts), np.flatnonzero(ids < 0)
        if len(spelled):
            place, count = p.place[spelled], np.ones(len(ids), np.int64)
            count[spelled] = self.bytes[place]
            ids = np.repeat(ids, count)
            text = (self.codes[place] - np.uint64(1)).astype(np.uint32).tobytes().decode("utf-32-le")
            ids[ids < 0] = np.frombuffer(text.encode(), np.uint8).astype(np.int32) + self.first_byte
            np.add.at(sizes, p.row[spelled], count[spelled] - 1)
        return ids, sizes


_SAMPLES = "segmentations array<struct<ids: array<int>, log_probability: double, inclusion: double>>"


def sample_segmentations(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", samples: int = 2,
                         smoothing: float = 1.0, seed: int = 0) -> DataFrame:
    """``df`` with up to ``samples`` distinct segmentations of each whole text, the noisiest-best first.

    ``log_probability`` is a segmentation's own under the lattice; ``inclusion`` estimates how
    likely a draw of this size contains it, so weighting by its inverse undoes the
    sampling.  A text with fewer segmentations has them all, at inclusion 1.  An empty text has one without
    pieces, a null text none.  Equal texts under equal keys (null counts as 0) are cut alike.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file, smoothing))
    base = df.drop("segmentations")
    names = [*base.columns, "segmentations"]
    at, key_at = base.columns.index(text), base.columns.index(key)
    kind = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("log_probability", pa.float64()), ("inclusion", pa.float64())]))

    def segmented(column: pa.Array, part: pa.Array, keys: np.ndarray) -> pa.Array:
        lattices = Lattices(part, keys, vocabulary.value)
        found, following = lattices.sample(samples)
        given = np.array(column.is_valid())
        live = np.array([on & given for _, on, _ in found])
        cuts = [lattices.pieces(p) for p, _, _ in found]
        # Rows by text, then by sample.
        texts, sample = np.nonzero(live.T)
        sizes = np.array([s for _, s in cuts])
        starts = np.cumsum(sizes, axis=1) - sizes + np.cumsum([0] + [len(i) for i, _ in cuts[:-1]])[:, None]
        size, start = sizes[sample, texts], starts[sample, texts]
        ends = np.cumsum(size)
        order = np.arange(size.sum()) + np.repeat(start - (ends - size), size)
        ids = np.concatenate([i for i, _ in cuts])[order]
        p = np.array([t for _, _, t in found])[sample, texts]
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(p - following[texts]))
        rows = pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids)),
             pa.array(p), pa.array(inclusion)], fields=list(kind.value_type))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(live.sum(axis=0))), pa.int32()), rows)

    def cut(batches):
        for batch in batches:
            keys = np.array(batch.column(key_at).cast(pa.int64()).fill_null(0)).view(np.uint64) + np.uint64(seed << 40)
            for lo, part in slices(batch.column(at), SLICE_BYTES):
                rows = batch.slice(lo, len(part))
                # The lattices of one slice are gone before the next one's are built.
                lists = segmented(rows.column(at), part, keys[lo:lo + len(part)])
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=names)

    return base.mapInArrow(releasing(cut), StructType([*base.schema, *StructType.fromDDL(_SAMPLES)]))


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``df`` with the text that the piece ids in column ``ids`` spell; null ids give null."""
    with open(model_file, "rb") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())
    base = df.drop(into)
    at, names = base.columns.index(ids), [*base.columns, into]

    def decode(batches):
        pieces = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [None if x is None else pieces.decode(x) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return base.mapInArrow(decode, StructType([*base.schema, *StructType.fromDDL(f"`{into}` string")]))
