"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only toxic examples are certain; the other texts are a mixture of both classes.
A logistic model over word and word-beginning features minimises the
non-negative positive-unlabelled risk: the unlabelled texts count as clean, and
the share of toxic ones among them, known from the class prior, is taken off
again.  Where that correction would push the clean part of the risk below zero
(the model is fitting single texts), the step goes the other way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .text_arrays import slices, word_hashes

#: ASCII bytes that end a word: everything but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
BEGINNING_BYTES = 4


def _features(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a slice: its words and their first bytes."""
    words, rows = word_hashes(part, SEPARATORS)
    stems, stem_rows = word_hashes(part, SEPARATORS, BEGINNING_BYTES)
    return np.concatenate((rows, stem_rows)), np.concatenate((words, stems ^ np.uint64(1)))


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])
    return rows[new], features[new]


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, part: pa.Array) -> np.ndarray:
        total = np.full(len(part), self.bias)
        if len(self.features):
            rows, found = _features(part)
            i = np.searchsorted(self.features, found)
            i[i == len(self.features)] = 0
            hit = self.features[i] == found
            rows, i = _distinct(rows[hit], i[hit])
            total += np.bincount(rows, self.weights[i], minlength=len(part))
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, features: np.ndarray, positive: np.ndarray, prior: float, most_features: int = 4096,
        least_texts: int = 4, steps: int = 600, rate: float = 0.1, penalty: float = 1e-4) -> ToxicityModel:
    """A model from distinct (row, feature) pairs and, for each row, whether it is a confirmed positive.

    Features are those of at least ``least_texts`` positives whose share among
    positives exceeds their share among unlabelled texts the most, in standard errors.
    """
    n_pos, n_un = max(1, int(positive.sum())), max(1, int((~positive).sum()))
    # Only features of enough positives can be chosen; the others go before any larger sort.
    names, count = np.unique(features[positive[rows]], return_counts=True)
    names = names[count >= least_texts]
    if not len(names):
        return ToxicityModel(names, np.zeros(0), float(np.log(prior / (1 - prior))))
    column = np.searchsorted(names, features)
    column[column == len(names)] = 0
    known = names[column] == features
    rows, column = rows[known], column[known]
    in_pos = np.bincount(column, positive[rows], minlength=len(names))
    in_un = np.bincount(column, ~positive[rows], minlength=len(names))
    p, u = in_pos / n_pos, in_un / n_un
    z = (p - u) / np.sqrt((p + 1 / n_pos) / n_pos + (u + 1 / n_un) / n_un)
    z[z < 3] = 0
    chosen = np.sort(np.argsort(-z, kind="stable")[:min(most_features, int((z > 0).sum()))])
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[column] >= 0
    rows, column = rows[keep], place[column[keep]]
    share = np.where(positive, 1 / n_pos, 1 / n_un)
    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    moment, square, moment_b, square_b = np.zeros_like(weights), np.zeros_like(weights), 0.0, 0.0
    for step in range(1, steps + 1):
        logit = bias + np.bincount(rows, weights[column], minlength=len(positive))
        q = 1 / (1 + np.exp(-logit))
        as_clean = np.logaddexp(0, logit) * share
        clean_risk = as_clean[~positive].sum() - prior * as_clean[positive].sum()
        clean = np.where(positive, -prior, 1.0) * q * share
        slope = clean + np.where(positive, prior * (q - 1) * share, 0) if clean_risk >= 0 else -clean
        g, gb = np.bincount(column, slope[rows], minlength=len(weights)) + penalty * weights, slope.sum()
        moment, square = 0.9 * moment + 0.1 * g, 0.999 * square + 0.001 * g * g
        moment_b, square_b = 0.9 * moment_b + 0.1 * gb, 0.999 * square_b + 0.001 * gb * gb
        scale = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        weights -= scale * moment / (np.sqrt(square) + 1e-8)
        bias -= scale * moment_b / (np.sqrt(square_b) + 1e-8)
    return ToxicityModel(names[chosen], weights, float(bias))


def _pairs(batches):
    """Each distinct text once, as its label, a digest and its features."""
    for batch in batches:
        for lo, part in slices(batch.column(0)):
            rows, found = _distinct(*_features(part))
            cuts = np.searchsorted(rows, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(lo, len(part)),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found.view(np.int64)))],
                names=["positive", "features"])


def train(documents: DataFrame, labels: DataFrame, positives: int = 6000, unlabelled: int = 12000,
          **fitting) -> ToxicityModel:
    """Fit on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``positives`` confirmed toxic texts and ``unlabelled`` others are drawn by a
    hash of doc_id, copies counting once; the class prior is the toxic share of the
    labels.  Without toxic labels every text scores near zero.
    """
    n, toxic = labels.where("toxic is not null").agg(
        F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    total = documents.count()
    if not toxic or not total:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000)) / 1e6
    ids = labels.where((F.col("toxic") == 1) & (draw < positives / toxic)).select("doc_id").distinct()
    sample = (documents.join(F.broadcast(ids), "doc_id").select("text", F.lit(True).alias("positive"))
              .unionByName(documents.where(draw > 1 - unlabelled / total).select("text", F.lit(False).alias("positive")))
              .where("text is not null").dropDuplicates(["text", "positive"]))
    found = sample.mapInArrow(_pairs, "positive boolean, features array<long>").toArrow()
    lists = found.column("features").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit(np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy().view(np.uint64),
               found.column("positive").to_numpy().astype(bool), min(0.9, max(1e-4, toxic / n)), **fitting)


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``toxicity`` (0 to 1) of each whole text; a null or empty one scores as a text without any feature."""
    base = df.drop("toxicity")
    at, names = base.columns.index(text), [*base.columns, "toxicity"]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            scores = [shared.value.score(part) for _, part in slices(batch.column(at))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=names)

    return base.mapInArrow(predict, StructType([*base.schema, *StructType.fromDDL("toxicity double")]))
