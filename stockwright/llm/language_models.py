"""Language identification with interpolated Kneser-Ney character models.

One model per language, all stored together: for each order, the hashes of
every n-gram seen in any language in one sorted array, and beside it a matrix
of log-probabilities with a column per language.  A text gets the language of
the lowest cross-entropy per character.  A text that its best model finds far
less likely than that model finds held-back texts of the language is rejected.

Letters are folded to lower case; everything else only separates words, so
punctuation, digits and capitals do not change a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .text_arrays import code_points, releasing, row_slices

ORDER = 4
DISCOUNT = 0.75
#: Nats per character above a language's usual cross-entropy that no text is rejected for.
MARGIN = 0.8
UNDETERMINED = "und"
#: Bytes of text looked at together; the working arrays take over a hundred times as much.
SLICE_BYTES = 1 << 18
_RADIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """The lower-case code point of every letter; 0 for all else."""
    return np.fromiter((ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)),
                       np.uint32, 0x110000)


def _symbols(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters with single zeros between words, each text after ``ORDER - 1`` zeros.

    Returns that array, the positions in it to be predicted, and their texts' rows.
    """
    points, lengths = code_points(part)
    letters = _folded()[points]
    rows = np.repeat(np.arange(len(lengths)), lengths)
    before = np.concatenate((np.zeros(1, np.uint32), letters[:-1]))[:len(letters)]
    starts = np.cumsum(lengths)[:-1]
    before[starts[starts < len(letters)]] = 0
    keep = (letters != 0) | (before != 0)
    letters, rows = letters[keep], rows[keep]
    at = np.arange(len(letters)) + (ORDER - 1) * (rows + 1)
    out = np.zeros(len(letters) + (ORDER - 1) * (len(lengths) + 1), np.uint64)
    out[at] = letters
    return out, at, rows


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of n-grams given as one array per position, oldest first."""
    h = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        h = (h + c + np.uint64(1)) * _RADIX
        h ^= h >> np.uint64(29)
    return h


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted key in the sorted ``keys``, and whether it is there."""
    i = np.searchsorted(keys, wanted)
    i[i == len(keys)] = 0
    return i, keys[i] == wanted


@dataclass
class LanguageModels:
    languages: list[str]
    uniform: float = 1.0
    grams: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    backoffs: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    centre: np.ndarray | None = None
    slack: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, grams: np.ndarray,
            counts: np.ndarray) -> LanguageModels:
        """Models from counted n-grams: the language's index, ``ORDER`` symbols and a count per row."""
        n = len(languages)
        levels = {ORDER: (language, grams, counts.astype(float))}
        for k in range(ORDER - 1, 0, -1):
            rows = np.column_stack((levels[k + 1][0], levels[k + 1][1][:, 1:]))
            unique, kinds = np.unique(rows, axis=0, return_counts=True)
            levels[k] = (unique[:, 0].astype(int), unique[:, 1:], kinds.astype(float))
        self = cls(languages, -np.log(len(np.unique(grams[:, -1])) + 1.0))
        for k in range(1, ORDER + 1):
            lang, symbols, count = levels[k]
            columns = list(symbols.T.astype(np.uint64))
            keys, first, row = np.unique(_key(columns), return_index=True, return_inverse=True)
            contexts, context = np.unique(
                _key(columns[:-1]) if k > 1 else np.zeros(len(lang), np.uint64), return_inverse=True)
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, (context, lang), count)
            np.add.at(kinds, (context, lang), 1)
            left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            shorter = self._log_probability([c[first] for c in columns[1:]], len(first))
            p = np.exp(shorter) * left[context[first]]
            np.add.at(p, (row, lang), (count - DISCOUNT) / total[context, lang])
            self.backoffs[k] = contexts, np.log(left).astype(np.float32)
            self.grams[k] = keys, np.log(p).astype(np.float32)
        return self

    def _log_probability(self, columns: list[np.ndarray], size: int) -> np.ndarray:
        """Log-probability per language of each n-gram's last symbol after the others."""
        k = len(columns)
        if not k:
            return np.full((size, len(self.languages)), self.uniform, np.float32)
        i, seen = _find(self.grams[k][0], _key(columns))
        out = self.grams[k][1][i]
        if not seen.all():
            lost = np.flatnonzero(~seen)
            fewer = [c[lost] for c in columns]
            rest = self._log_probability(fewer[1:], len(lost))
            j, known = _find(self.backoffs[k][0],
                             _key(fewer[:-1]) if k > 1 else np.zeros(len(lost), np.uint64))
            out[lost] = rest + np.where(known[:, None], self.backoffs[k][1][j], np.float32(0))
        return out

    def cross_entropy(self, part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol of each text under each language, and the texts' symbol counts."""
        symbols, at, rows = _symbols(part)
        size = np.bincount(rows, minlength=len(part))
        total = np.zeros((len(part), len(self.languages)))
        if len(at):
            p = self._log_probability([symbols[at - j] for j in range(ORDER - 1, -1, -1)], len(at))
            some = np.flatnonzero(size)
            total[some] = np.add.reduceat(p, (np.cumsum(size) - size)[some], axis=0, dtype=np.float64)
        return -total / np.maximum(size, 1)[:, None], size


def _gram_counts(languages: list[str]):
    def count(batches):
        for rows, part in row_slices(batches, 1, SLICE_BYTES):
            symbols, at, row = _symbols(part)
            if len(at):
                known = np.array([languages.index(x) for x in rows.column(0).to_pylist()])
                columns = [known[row].astype(np.uint64), *(symbols[at - j] for j in range(ORDER - 1, -1, -1))]
                _, first, n = np.unique(_key(columns), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[first].astype(np.int64)) for c in columns), pa.array(n)],
                    names=["language", *_PLACES, "n"])
    return count


_PLACES = [f"s{i}" for i in range(ORDER)]


def train(documents: DataFrame, texts_per_language: int = 3000, calibration_share: float = 0.2,
          slack: float = 3.0) -> LanguageModels:
    """Fit on ``documents`` (doc_id, text, lang), rows without text or lang aside.

    About ``texts_per_language`` whole texts of each language are drawn by a hash of
    doc_id; of these ``calibration_share`` are kept from the counts and set the
    rejection limits: ``slack`` times the largest excess seen among them.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([])
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(1.0, texts_per_language / sizes[k]))])[F.col("lang")]
    sample = known.where(draw < share).select("lang", "text", (draw < share * calibration_share).alias("apart"))
    counted = (sample.where(~F.col("apart") | (share >= 1.0)).select("lang", "text")
               .mapInArrow(releasing(_gram_counts(languages)), ", ".join(f"{c} long" for c in ("language", *_PLACES, "n")))
               .groupBy("language", *_PLACES).agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return LanguageModels([])
    models = LanguageModels.fit(languages, counted["language"].to_numpy(),
                                counted[_PLACES].to_numpy(), counted["n"].to_numpy())
    held = score(sample.where("apart"), models).where("symbols > 0 and language = lang").select(
        "lang", "cross_entropy", "symbols").toPandas()
    centre, most = np.full(len(languages), 3.0), np.full(len(languages), 20.0)
    for i, k in enumerate(languages):
        own = held[held["lang"] == k]
        if len(own) >= 20:
            centre[i] = np.average(own["cross_entropy"], weights=own["symbols"])
            most[i] = ((own["cross_entropy"] - centre[i]) * np.sqrt(own["symbols"])).max()
    models.centre, models.slack = centre, slack * np.maximum(most, 1.0)
    return models


def score(df: DataFrame, models: LanguageModels, text: str = "text", evidence: int = 20) -> DataFrame:
    """``df`` with language, confidence, cross_entropy, symbols and accepted.

    language is ``und`` (confidence 0, not accepted) for a null text or one without
    letters.  confidence is the softmax over ``evidence`` characters' worth of the
    per-character scores, so it does not saturate with length.  Ties go to the
    language first in order.  Columns of these names in ``df`` are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)
    added = ["language", "confidence", "cross_entropy", "symbols", "accepted"]
    base = df.drop(*added)
    schema = StructType([*base.schema, *StructType.fromDDL(
        "language string, confidence double, cross_entropy double, symbols long, accepted boolean")])
    at, names = base.columns.index(text), [*base.columns, *added]

    def predict(batches):
        m = shared.value
        for rows, part in row_slices(batches, at, SLICE_BYTES):
            if not m.languages:
                h, n = np.zeros((len(part), 1)), np.zeros(len(part), int)
            else:
                h, n = m.cross_entropy(part)
            best = h.argmin(axis=1)
            low = h[np.arange(len(h)), best]
            odds = np.exp(-np.minimum(n, evidence)[:, None] * (h - low[:, None]))
            some = n > 0
            language = [m.languages[b] if s else UNDETERMINED for b, s in zip(best, some, strict=True)]
            limit = np.inf if m.slack is None else m.centre[best] + np.maximum(
                MARGIN, m.slack[best] / np.sqrt(np.maximum(n, 1)))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(language, pa.string()), pa.array(np.where(some, 1 / odds.sum(axis=1), 0.0)),
                 pa.array(np.where(some, low, 0.0)), pa.array(n.astype(np.int64)), pa.array(some & (low <= limit))],
                names=names)

    return base.mapInArrow(releasing(predict), schema)


def identify_languages(documents: DataFrame, learn_from: Column | None = None, **training) -> DataFrame:
    """The language of every whole text of ``documents``; models learn from rows where ``learn_from`` holds.

    Predictions see the text only.  Repeated rows are predicted alike; an empty table gives an empty result.
    """
    rows = documents if learn_from is None else documents.where(learn_from)
    return score(documents, train(rows.select("doc_id", "text", "lang"), **training))
