"""Find documents that contain benchmark items, copied or paraphrased.

Items and documents are compared in a latent space.  Words are weighted by how
few documents have them, and a randomised singular value decomposition of the
items' weighted word counts gives the space.  Only words of the items have
coordinates in it.  A passage is a candidate if its cosine with an item, times
its length over the item's length, is high: text around a copied item makes the
passage longer and its cosine smaller, and leaves this product as it is.  The
longest common subsequence with the item, within a stretch of text not much longer
than the item, and its last words, the answer, decide.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.scratch import materialize

_WORD = re.compile(r"\w+")
#: A passage is this many blocks, and starts at every block, so that any run of
#: words up to two blocks long lies within one passage.
BLOCK_WORDS, PASSAGE_BLOCKS = 32, 3
#: Items longer than two blocks are searched by each of their pieces.
PIECE_WORDS = 2 * BLOCK_WORDS
MAX_BENCHMARK_WORDS = 20_000_000


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        if x in places:
            hit = row & places[x]
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _has_run(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether ``run`` stands in ``words``, word for word."""
    if len(run) > len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(run)) == run).all(axis=1).any())


def closest_match(item: np.ndarray, passage: np.ndarray, verbatim: float, paraphrase: float, answer_words: int,
                  stretch: float) -> tuple[float, bool] | None:
    """(common share, answer found) of the stretch of ``passage`` most like ``item``, or None without a match.

    Any stretch of up to ``stretch`` times the item's length lies in one of the
    windows compared, which are an eighth of the item longer.
    """
    question, answer = item[:-answer_words], item[-answer_words:]
    lowest = min(verbatim * len(item), paraphrase * len(question) + len(answer)) if len(question) else verbatim * len(item)
    if common_subsequence(item, passage) < lowest:
        return None
    step = max(1, len(item) // 8)
    width = math.ceil(stretch * len(item)) + step
    best = None
    for start in range(0, max(1, len(passage) - width + step), step):
        window = passage[start:start + width]
        common = common_subsequence(item, window)
        if common < lowest:
            continue
        answered = _has_run(window, answer)
        reworded = answered and len(question) and common_subsequence(question, window) >= paraphrase * len(question)
        if common >= verbatim * len(item) or reworded:
            best = max(best or (0.0, False), (common / len(item), answered))
    return best


@dataclass
class Benchmark:
    """Benchmark items as word numbers, with their coordinates in the latent space."""

    items: list[int]
    words: list[np.ndarray]
    vocabulary: dict[str, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    axes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    pieces: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    lengths: np.ndarray = field(default_factory=lambda: np.zeros(0))
    piece_item: np.ndarray = field(default_factory=lambda: np.zeros(0, int))


def read_benchmark(benchmark: DataFrame) -> Benchmark:
    """Bring the items to the driver, after checking that they are few enough to broadcast.

    Items without an id or without any word are skipped.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > 8 * MAX_BENCHMARK_WORDS:
        raise ValueError(f"the benchmark has {size} characters; split it and search for the parts one by one")
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().toPandas()
    vocabulary: dict[str, int] = {}
    items, words = [], []
    for item, text in sorted(zip(rows.item_id.tolist(), rows.text)):
        if found := words_of(text):
            items.append(item)
            words.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found], np.int32))
    return Benchmark(items, words, vocabulary)


def _word_numbers(docs: DataFrame, benchmark) -> DataFrame:
    """(doc_id, words): each whole text as numbers of benchmark words, -1 for any other word."""
    @F.pandas_udf("binary")
    def numbers(texts: pd.Series) -> pd.Series:
        get = benchmark.value.vocabulary.get
        return pd.Series([np.fromiter((get(w, -1) for w in words_of(t)), np.int32).tobytes() for t in texts], dtype=object)

    return docs.select(F.col("doc_id"), numbers("text").alias("words"))


def _document_counts(numbers: DataFrame, size: int) -> np.ndarray:
    """In how many documents each benchmark word stands."""
    def count(batches):
        seen = np.zeros(size, np.int64)
        for batch in batches:
            for data in batch.words:
                found = np.unique(np.frombuffer(data, np.int32))
                seen[found[found >= 0]] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"word": at, "n": seen[at]})

    rows = numbers.select("words").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size)
    out[rows.word] = rows.n
    return out


def randomised_axes(passages: DataFrame, size: int, rank: int, seed: int = 5, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors (size x rank) of a distributed sparse matrix.

    ``passages(columns array<int>, weights array<double>)`` has a row for each
    matrix row.  Starting from random directions Q, every round computes
    A^T (A Q) as a sum over the rows and makes the columns orthogonal; only
    size x rank numbers leave a task.
    """
    rank = min(rank, size)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, rank)))[0]
    context = passages.sparkSession.sparkContext
    for _ in range(rounds + 1):
        shared = context.broadcast(q)

        def multiply(batches, shared=shared):
            total = np.zeros((size, rank))
            for batch in batches:
                for columns, weights in zip(batch.columns_, batch.weights):
                    np.add.at(total, columns, np.outer(weights, weights @ shared.value[columns]))
            at = np.flatnonzero(total.any(axis=1))
            if len(at):
                yield pd.DataFrame({"row": at, "x": list(total[at])})

        parts = passages.withColumnRenamed("columns", "columns_").mapInPandas(multiply, "row int, x array<double>")
        sums = parts.groupBy("row").agg(F.array(*[F.sum(F.col("x")[k]) for k in range(rank)]).alias("x")).toPandas()
        product = np.zeros((size, rank))
        if len(sums):
            product[sums.row] = np.stack(sums.x)
        left, values, _ = np.linalg.svd(product, full_matrices=False)
        q = left[:, values > 1e-9 * max(values.max(initial=0), 1e-9)]
        rank = q.shape[1]
        if not rank:
            break
    return q


def _lay_out(spark, benchmark: Benchmark, doc_counts: np.ndarray, documents: int, rank: int) -> None:
    """Weights, latent axes and the coordinates of all pieces of the items."""
    benchmark.weights = np.log((documents + 1) / (doc_counts + 1)) + 1e-3
    rows, owner = [], []
    for i, words in enumerate(benchmark.words):
        starts = range(0, max(1, len(words) - BLOCK_WORDS), PIECE_WORDS) if len(words) > PIECE_WORDS else [0]
        for start in starts:
            columns, counts = np.unique(words[start:start + PIECE_WORDS], return_counts=True)
            rows.append((columns.tolist(), (counts * benchmark.weights[columns]).tolist()))
            owner.append(i)
    passages = spark.createDataFrame(rows, "columns array<int>, weights array<double>")
    benchmark.axes = randomised_axes(passages, len(benchmark.vocabulary), rank).astype(np.float32)
    points = np.stack([np.array(w) @ benchmark.axes[c] for c, w in rows])
    benchmark.lengths = np.linalg.norm(points, axis=1) + 1e-12
    benchmark.pieces = (points / benchmark.lengths[:, None] ** 2).astype(np.float32)
    benchmark.piece_item = np.array(owner)


def _matches(words: np.ndarray, benchmark: Benchmark, coordinates: np.ndarray, least_cover: float, rule: dict):
    """(item, cosine, common share, answer found) for the items that a document contains."""
    known = np.flatnonzero(words >= 0)
    if not len(known):
        return
    blocks, first = np.unique(known // BLOCK_WORDS, return_index=True)
    sums = np.zeros((int(blocks[-1]) + PASSAGE_BLOCKS, coordinates.shape[1]), np.float32)
    sums[blocks + PASSAGE_BLOCKS - 1] = np.add.reduceat(coordinates[words[known]], first, axis=0)
    passages = sum(sums[i:len(sums) - PASSAGE_BLOCKS + 1 + i] for i in range(PASSAGE_BLOCKS))
    lengths = np.linalg.norm(passages, axis=1)
    at = np.flatnonzero(lengths > 0)
    best: dict[int, tuple] = {}
    for low in range(0, len(at), 4096):
        rows = at[low:low + 4096]
        covers = passages[rows] @ benchmark.pieces.T
        for row, piece in zip(*np.nonzero(covers >= least_cover)):
            i = int(benchmark.piece_item[piece])
            item, start = benchmark.words[i], (int(rows[row]) - PASSAGE_BLOCKS + 1) * BLOCK_WORDS
            passage = words[max(0, start - len(item)):start + PASSAGE_BLOCKS * BLOCK_WORDS + len(item)]
            if match := closest_match(item, passage, **rule):
                found = (*match, float(covers[row, piece] * benchmark.lengths[piece] / lengths[rows[row]]))
                best[i] = max(best.get(i, found), found)
    for i, (share, answer, cosine) in best.items():
        yield benchmark.items[i], cosine, share, answer


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, rank: int = 256, least_cover: float = 0.5,
                      verbatim: float = 0.9, paraphrase: float = 0.6, answer_words: int = 5, stretch: float = 1.5) -> DataFrame:
    """(doc_id, item_id, cosine, common, answer) for each document and the items it contains.

    ``common`` is the share of the item's words in its longest common
    subsequence with a stretch of the text about ``stretch`` times as long as the
    item.  A match has at least ``verbatim`` of them, or the item's last
    ``answer_words`` words in a row and ``paraphrase`` of the words before them.
    Case and punctuation do not count.  With more pieces of items than ``rank``
    axes, the search has more candidates to check, not fewer matches.

    Null and wordless texts and items match nothing, repeated rows match alike,
    and an empty benchmark gives an empty result.  Word weights come from all
    documents.  Columns other than doc_id and text, item_id and text are ignored.
    """
    spark, items = docs.sparkSession, read_benchmark(benchmark)
    schema = "doc_id long, item_id long, cosine double, common double, answer boolean"
    if not items.items:
        return spark.createDataFrame([], schema)
    numbers = materialize(_word_numbers(docs, spark.sparkContext.broadcast(items)))
    _lay_out(spark, items, _document_counts(numbers, len(items.vocabulary)), numbers.count(), rank)
    rule = {"verbatim": verbatim, "paraphrase": paraphrase, "answer_words": answer_words, "stretch": stretch}
    shared = spark.sparkContext.broadcast(items)  # within the size that read_benchmark allows

    def search(batches):
        known = shared.value
        coordinates = known.axes * known.weights[:, None].astype(np.float32)
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, data in zip(batch.doc_id, batch.words)
                    for match in _matches(np.frombuffer(data, np.int32), known, coordinates, least_cover, rule)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "common", "answer"])

    return numbers.mapInPandas(search, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns are unchanged."""
    leaks = benchmark_matches(docs, benchmark, **options).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")
