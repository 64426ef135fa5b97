"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the bytes that followed them.
A byte costs as many bits as the longest known context gives it; if that
context never saw the byte, an escape is paid and a shorter one is asked.  The
language that codes a text in the fewest bits is the answer.  The trees are
frozen after learning, and contexts do not reach back beyond the blank before a
word, so a word's cost is the same wherever it stands.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"


def _grams(word: str, order: int):
    """The bytes of a word, each after its context of up to ``order`` bytes."""
    data = b" " + word.encode("utf-8", "surrogatepass") + b" "
    return [data[max(0, i - order):i + 1] for i in range(1, len(data))]


class ContextTrees:
    """Byte counts by language and context, turned into code lengths.

    ``bits`` has a row of code lengths (one per language) for every known gram,
    a context and the byte after it; further rows hold the price of an escape
    from each context, and the last one that of a byte no context knows.
    """

    def __init__(self, languages: list[str], grams: list[bytes], counts: np.ndarray, order: int):
        """``counts[i, k]``: how often ``grams[i]`` occurred in language k; with a gram come all its ends."""
        self.languages, self.order = languages, order
        self.row = {gram: i for i, gram in enumerate(grams)}
        self.escape_row: dict[bytes, int] = {}
        contexts = np.fromiter((self.escape_row.setdefault(g[:-1], len(self.escape_row)) for g in grams), np.int64, len(grams))
        totals, kinds = (np.zeros((len(self.escape_row), len(languages))) for _ in range(2))
        np.add.at(totals, contexts, counts)
        np.add.at(kinds, contexts, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(totals > 0, -np.log2(kinds / (totals + kinds)), 0.0)
            bits = -np.log2(counts / (totals + kinds)[contexts])
        shorter = np.array([self.row.get(g[1:], -1) if len(g) > 1 else -1 for g in grams], np.int64)
        lengths = np.array([len(g) for g in grams], np.int64)
        for length in range(1, order + 2):  # a byte unseen here costs an escape and what the shorter context asks
            rows = np.flatnonzero(lengths == length)
            other = escapes[contexts[rows]] + (bits[shorter[rows]] if length > 1 else 8.0)
            bits[rows] = np.where(counts[rows] > 0, bits[rows], other)
        self.escape_row = {c: len(grams) + i for c, i in self.escape_row.items()}
        self.bits = np.concatenate([bits, escapes, np.full((1, len(languages)), 8.0)]).astype(np.float32)
        self.words: dict[str, int] = {}
        self.costs = np.zeros((0, len(languages)), np.float32)

    def _rows_of_gram(self, gram: bytes) -> list[int]:
        """The rows of ``bits`` that add up to the price of the last byte after the others."""
        rows = []
        for start in range(len(gram)):
            known = self.row.get(gram[start:])
            if known is not None:
                return [*rows, known]
            if gram[start:-1] in self.escape_row:
                rows.append(self.escape_row[gram[start:-1]])
        return [*rows, len(self.bits) - 1]

    def _learn_costs(self, words: list[str]) -> None:
        """Price the given new words together."""
        rows, starts, get = [], [], self.row.get
        for word in words:
            starts.append(len(rows))
            for gram in _grams(word, self.order):
                known = get(gram)
                if known is None:
                    rows.extend(self._rows_of_gram(gram))
                else:
                    rows.append(known)
        new = np.add.reduceat(self.bits[rows], starts, axis=0)
        first = len(self.words)
        if first + len(words) > len(self.costs):
            self.costs = np.concatenate([self.costs[:first], np.zeros((first + 2 * len(words), len(self.languages)), np.float32)])
        self.costs[first:first + len(words)] = new
        self.words.update(zip(words, range(first, first + len(words))))

    def code_lengths(self, text: str, part_words: int = 50_000, known_words: int = 400_000) -> np.ndarray:
        """Bits that each language needs for the whole text.

        Prices of up to about ``known_words`` words are remembered between texts.
        """
        words, bits = text.lower().split(), np.zeros(len(self.languages))
        for at in range(0, len(words), part_words):
            part = words[at:at + part_words]
            if len(self.words) > known_words:
                self.words.clear()
            if new := [w for w in dict.fromkeys(part) if w not in self.words]:
                self._learn_costs(new)
            rows = np.fromiter(map(self.words.__getitem__, part), np.int64, len(part))
            bits += self.costs[rows].sum(axis=0, dtype=np.float64)
        return bits

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its probability, all languages being equally likely before."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def learn_languages(docs: DataFrame, order: int = 4, docs_per_language: int = 500,
                    least_count: int = 2) -> ContextTrees:
    """Count byte contexts in about ``docs_per_language`` documents of each language.

    ``docs`` has doc_id, text and lang; rows with a null in any of them are
    skipped.  A document is taken by a hash of its id, so reruns take the same.
    Bytes that followed a context less than ``least_count`` times are left out.
    """
    known = docs.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    sizes = known.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # one row per language, as the trees have; texts are sampled where they are read
    sample = known.join(F.broadcast(sizes), "lang").where(share < F.lit(float(docs_per_language)) / F.col("count"))

    def count(batches):
        words, grams = {}, Counter()
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                words.setdefault(lang, Counter()).update(text.lower().split())
        for lang, counter in words.items():
            ends = Counter()
            for word, n in counter.items():
                for gram in _grams(word, order):
                    ends[gram] += n
            for gram, n in ends.items():
                for start in range(len(gram)):
                    grams[lang, gram[start:]] += n
        if grams:
            yield pd.DataFrame({"lang": [k[0] for k in grams], "gram": [k[1] for k in grams], "n": list(grams.values())})

    table = (sample.select("lang", "text").mapInPandas(count, "lang string, gram binary, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).toPandas())  # bounded by the sample
    languages = sorted(table.lang.unique())
    grams, row = np.unique(table.gram.map(bytes).to_numpy(object), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)), np.float32)
    counts[row, np.searchsorted(np.array(languages, object), table.lang.to_numpy(object))] = table.n
    return ContextTrees(languages, grams.tolist(), counts, order)


def with_language(docs: DataFrame, trees: ContextTrees, text_column: str = "text") -> DataFrame:
    """``docs`` with columns lang_pred and score (0 to 1) for each whole text.

    A null text, or one without any letter, gets ``und`` and score 0.  Existing
    columns named lang_pred or score are replaced, others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the learning sample

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_language", predict(F.col(text_column)))
    return (found.withColumn("lang_pred", F.col("_language.lang_pred"))
            .withColumn("score", F.col("_language.score")).drop("_language"))
