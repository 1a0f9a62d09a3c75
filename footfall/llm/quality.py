"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own make-up and that of its neighbours speak for
either, and lines tend to be what the line before was.  A document's quality is
the probability that its lines are good, each weighted by its length, brought to
the scale of the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from footfall.llm.storage import table
from footfall.llm.words import NOT_SPACE, words

# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 4000
# Training reads long documents in stretches of so many lines.
STRETCH = 32
GOOD_SCORE = 0.7


def _marks(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=np.int32)
    out[list(characters)] = 1
    return out


UPPER = _marks(bytes(range(65, 91)))
DIGIT = _marks(b"0123456789")
STOP = _marks(b".,;:?'\"()-")
SYMBOL = _marks(b"!#$%&*+/<=>@[\\]^_`{|}~")
FEATURES = 8


def line_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of documents: where each one's lines begin in the rows that
    follow, the rows (a constant, shares of character classes and of repeated
    words, word and line length), and the line lengths in bytes."""
    for found in words(texts, NOT_SPACE):
        text, at = found.as_written, found.places
        breaks = np.flatnonzero(text == 10) + 1
        # Empty documents have one empty line, so equal places stay.
        starts = np.sort(np.concatenate([at[:-1], breaks[~np.isin(breaks, at)]]))
        ends = np.append(starts[1:], at[-1])
        length = (ends - starts).astype(float)

        def share(marked: np.ndarray, whole: np.ndarray, lo=starts, hi=ends) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(marked)])
            return (sums[hi] - sums[lo]) / np.maximum(whole, 1)

        first, last = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
        n_words = (last - first).astype(float)
        again = np.zeros(len(found.hashes), dtype=np.int32)
        again[1:] = found.hashes[1:] == found.hashes[:-1]
        rows = np.stack([
            np.ones(len(starts)),
            share(UPPER[text], length), share(DIGIT[text], length), share(STOP[text], length),
            share(SYMBOL[text], length), share(again, n_words, first, last),
            length / np.maximum(n_words, 1) / 10, np.log1p(length) / 10,
        ], axis=1)
        # Empty documents start where the next one does, and come first.
        same = np.arange(len(at) - 1) - np.searchsorted(at[:-1], at[:-1])
        yield np.searchsorted(starts, at[:-1]) + same, rows, length



def with_neighbours(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features, then the mean of those of the lines around it."""
    before, after = np.zeros_like(rows), np.zeros_like(rows)
    before[1:], after[:-1] = rows[:-1], rows[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.concatenate([rows, (before + after) / np.maximum(before[:, :1] + after[:, :1], 1)], axis=1)


def marginals(good: np.ndarray, bounds: np.ndarray, link: np.ndarray):
    """Forward-backward over all documents at once.

    ``good``: what speaks for each line being good; ``link[i, j]``: for ``j``
    after ``i``.  Gives the probability that each line is good and, for every
    line but a document's first, those of the four pairs with the line before.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, counts = bounds[:-1][order], counts[order]
    own = np.stack([np.zeros_like(good), good], axis=1)
    ahead, back = own.copy(), np.zeros_like(own)
    longest = int(counts[0]) if len(counts) else 0
    active = [int(np.searchsorted(-counts, -t, side="left")) for t in range(longest + 1)]
    for t in range(1, longest):
        now = first[:active[t]] + t
        came = ahead[now - 1][:, :, None] + link
        ahead[now] += np.logaddexp(came[:, 0], came[:, 1])
    for t in range(longest - 1, 0, -1):
        now = first[:active[t]] + t
        goes = link + (own[now] + back[now])[:, None, :]
        back[now - 1] = np.logaddexp(goes[:, :, 0], goes[:, :, 1])
    both = ahead + back
    total = np.logaddexp(both[:, 0], both[:, 1])
    later = np.ones(len(good), dtype=bool)
    later[bounds[:-1]] = False
    later = np.flatnonzero(later)
    pairs = np.exp(ahead[later - 1][:, :, None] + link + (own[later] + back[later])[:, None, :] - total[later][:, None, None])
    return np.exp(both[:, 1] - total), pairs, later


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class LineModel:
    """The fitted field: line weights, links, and the scale of the labels."""

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 300):
        """``documents``: line features, line lengths and label of each."""
        self.weights, self.link, self.scale = np.zeros(2 * FEATURES), np.zeros((2, 2)), np.array([1.0, 0.0])
        self.is_fitted = bool(documents)
        if not documents:
            return
        rows = np.concatenate([r for r, _, _ in documents])
        lengths = np.concatenate([n for _, n, _ in documents])
        bounds = np.cumsum([0, *(len(r) for r, _, _ in documents)])
        labels = np.array([y for _, _, y in documents], dtype=float)
        x, y = with_neighbours(rows, bounds), np.repeat(labels, np.diff(bounds))
        # Every document counts alike, and so do both labels.
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
        weight = np.repeat(share / np.diff(bounds), np.diff(bounds))
        cut = np.unique(np.concatenate([bounds, *(np.arange(a, b, STRETCH) for a, b in zip(bounds, bounds[1:]))]))
        values = np.zeros(2 * FEATURES + 4)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            p, pairs, later = marginals(x @ values[:-4], cut, values[-4:].reshape(2, 2))
            seen = np.zeros_like(pairs)
            seen[np.arange(len(later)), y[later].astype(int), y[later].astype(int)] = 1
            slope = np.concatenate([
                x.T @ ((y - p) * weight), ((seen - pairs) * weight[later][:, None, None]).sum(axis=0).ravel()])
            slope -= 1e-3 * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.link = values[:-4], values[-4:].reshape(2, 2)
        self._fit_scale(_logit(self.raw(rows, lengths, bounds)), labels)

    def _fit_scale(self, z: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression on one number, by Newton's method."""
        design = np.stack([z, np.ones_like(z)], axis=1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-design @ self.scale))
            bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
            self.scale = self.scale + np.linalg.solve(bend, design.T @ (labels - p) - 1e-3 * self.scale)

    def raw(self, rows: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        p, _, _ = marginals(with_neighbours(rows, bounds) @ self.weights, bounds, self.link)
        lengths = lengths + 1
        return np.add.reduceat(p * lengths, bounds[:-1]) / np.add.reduceat(lengths, bounds[:-1])

    def score(self, rows: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        z = _logit(self.raw(rows, lengths, bounds))
        return 1 / (1 + np.exp(-(self.scale[0] * z + self.scale[1])))


@arrow_udf(ArrayType(ArrayType(DoubleType())))
def _lines(texts: pa.Array) -> pa.Array:
    out = []
    for places, rows, lengths in line_features(texts):
        lines = np.concatenate([rows, lengths[:, None]], axis=1)
        out += [part.tolist() for part in np.split(lines, places[1:])]
    return pa.array(out, pa.list_(pa.list_(pa.float64())))


def fit_quality(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> LineModel:
    """A model from ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    At most ``at_most`` labelled ids among ``docs``, picked by hash, are fitted on, so fitting
    takes the same time for any corpus.  Null labels and ids with two different
    labels are left out; without labels every score is a half.
    """
    picked = (
        labels.select("doc_id", "quality").dropna().join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).filter("quality = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most).select("doc_id", "quality")
    )
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = known.select("doc_id", "quality", _lines("text").alias("lines")).collect()
    found.sort(key=lambda r: (r["doc_id"], r["quality"], len(r["lines"])))
    arrays = [(np.array(r["lines"]), r["quality"]) for r in found]
    return LineModel([(a[:, :-1], a[:, -1], int(y)) for a, y in arrays])


def quality_scorer(spark: SparkSession, model: LineModel):
    """A column function from text to its probability of being good."""
    fitted = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [
            fitted.value.score(rows, lengths, np.append(places, len(rows)))
            for places, rows, lengths in line_features(texts)
        ]
        return pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())

    return score.asNondeterministic()


def is_held_out(doc_id):
    """Documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; null and empty texts have one too."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    score = quality_scorer(spark, fit_quality(docs, labels))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
