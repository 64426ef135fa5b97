"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text is cut into bins.  Boosting visits the features in
turn, each time adding a small tree to the feature's own lookup table, and then
does the same for a few pairs of features.  A score is a sum of table entries,
so each feature's effect can be read off the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["words", "word_length", "capitals", "digits", "symbols", "stops", "high_bytes", "spaces",
            "distinct_words", "next_word_same", "one_letter_words", "line_words", "repeated_lines", "top_symbol"]
_CAPITALS, _DIGITS, _SPACES = slice(65, 91), slice(48, 58), [9, 10, 11, 12, 13, 32]
_STOPS = [ord(c) for c in ".,;:'\"()-?!"]
_SYMBOLS = [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"()-"]


def text_features(text: str | None) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(data, minlength=256)
    words, lines = text.split(), text.split("\n")
    size, n = max(1, len(data)), max(1, len(words))
    return [np.log1p(len(words)), size / n, counts[_CAPITALS].sum() / size, counts[_DIGITS].sum() / size,
            counts[_SYMBOLS].sum() / n, counts[_STOPS].sum() / n, counts[128:].sum() / size,
            counts[_SPACES].sum() / size, len(set(words)) / n ** 0.9, sum(map(eq, words, words[1:])) / n,
            sum(len(w) == 1 for w in words) / n, np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines),
            counts[_SYMBOLS].max() / n]


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """A least-squares tree over ordered bins: the value it gives each bin."""
    def value(a, b):
        return gradient[a:b].sum() / (weight[a:b].sum() + ridge)

    def grow(a, b, left):
        g, h = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
        if left and b - a > 1:
            gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
            cut = int(np.argmax(gain))
            if gain[cut] > g[-1] ** 2 / (h[-1] + ridge) + 1e-9:
                grow(a, a + cut + 1, left - 1)
                grow(a + cut + 1, b, left - 1)
                return
        out[a:b] = value(a, b)

    out = np.zeros(len(gradient))
    grow(0, len(gradient), depth)
    return out


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features, summed to log odds."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    intercept: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        odds = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            odds += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        for (i, j), table in self.pairs.items():
            odds += table[np.searchsorted(self.pair_edges[i], x[:, i], side="right"),
                          np.searchsorted(self.pair_edges[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-odds))


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, pair_bins: int = 8, rounds: int = 150,
        pair_rounds: int = 50, pairs: int = 6, rate: float = 0.15, ridge: float = 5.0) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1).

    Without both labels the model gives the share of label 1 (one half when
    there is no row at all).
    """
    def cuts(n):
        return [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]

    share = (y.sum() + 0.5) / (len(y) + 1)
    edges, pair_edges = cuts(bins), cuts(pair_bins)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, {}, float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    at = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, x.T)]
    odds = np.full(len(y), model.intercept)

    def slopes():
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _leaves(np.bincount(at[j], g, len(table)), np.bincount(at[j], h, len(table)), 2, ridge)
            table += step
            odds += step[at[j]]

    def cells(i, j):
        shape = len(pair_edges[i]) + 1, len(pair_edges[j]) + 1
        return coarse[i] * shape[1] + coarse[j], shape

    def tree(i, j, g, h):
        """One cut of feature i, then one of feature j on either side."""
        cell, shape = cells(i, j)
        grid_g, grid_h = (np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))
        best, out = -1.0, np.zeros(shape)
        for cut in range(1, shape[0]):
            sides = [(_leaves(grid_g[s].sum(0), grid_h[s].sum(0), 1, ridge), s) for s in (slice(0, cut), slice(cut, None))]
            gain = sum((v * grid_g[s].sum(0)).sum() for v, s in sides)
            if gain > best:
                best, out = gain, np.concatenate([np.repeat(v[None], len(range(*s.indices(shape[0]))), 0) for v, s in sides])
        return best, out

    g, h = slopes()
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -tree(*p, g, h)[0])[:pairs]
    model.pairs = {p: np.zeros(cells(*p)[1]) for p in ranked}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            step = rate * tree(i, j, *slopes())[1]
            table += step
            odds += step.ravel()[cells(i, j)[0]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> AdditiveModel:
    """Fit the model on at most ``max_labelled`` labelled documents.

    ``docs`` has doc_id and text; ``labels`` has doc_id and quality.  Rows whose
    quality is neither 0 nor 1 are skipped.  The documents are the labelled
    ones with the lowest hash of their id, so reruns take the same.
    """
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
             .where("doc_id is not null and quality in (0, 1)"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(x) for x in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_labelled rows
            .select("doc_id", "quality", features("text").alias("x")).toPandas().sort_values(["doc_id", "quality"]))
    x = np.array(rows.x.tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows.quality.to_numpy(float))


def with_quality(docs: DataFrame, model: AdditiveModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality.

    A null text counts as empty.  Other columns pass through unchanged; a
    column that already has the name of ``score_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few lookup tables

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(shared.value.score(x))

    return docs.withColumn(score_column, score(F.col(text_column)))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, max_labelled: int = 20_000) -> DataFrame:
    """The rows of ``docs`` whose quality score is at least ``least``; columns are unchanged."""
    model = learn_quality(docs, labels, max_labelled)
    return with_quality(docs, model, score_column="_quality").where(F.col("_quality") >= least).select(*docs.columns)
