"""Draw the documents whose word patterns are most like those of a target text collection.

Every run of one or two words is a feature, and features fall into a fixed
number of buckets by their CRC-32.  A bucket's gain says how much more often the
target texts use it than the documents do.  A document's weight is its mean
gain; adding Gumbel noise and keeping the highest sums draws without
replacement in proportion to the exponential of the weights.

Checksums are computed for many features at once: the distinct ones of a chunk
of text are grouped by length into matrices of bytes, and one step per column
brings all checksums of a matrix forward by one byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_keys
from starhouse.sources.scratch import materialize

#: Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
NORMALIZE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of text handled at once.  A longer text is cut between words.
CHUNK = 1 << 21
#: Features longer than this are rare, and their checksums are computed one by one.
LONGEST_ROW = 256


def _crc_table() -> np.ndarray:
    """What one byte does to a CRC-32, from its generator polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice ``data[start:start + length]`` of an array of bytes."""
    sums = np.empty(len(starts), np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[by_length], prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows = by_length[a:b]
        length = int(lengths[rows[0]])
        if length > LONGEST_ROW:
            sums[rows] = [zlib.crc32(data[s:s + length]) for s in starts[rows].tolist()]
            continue
        matrix = data[starts[rows] + np.arange(length)[:, None]]  # a row per byte position, so that columns lie together
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
        sums[rows] = ~crc
    return sums


def _pieces(text: bytes) -> Iterator[tuple[list[bytes], bool]]:
    """The words of a text in runs, and whether a run starts with the last word of the one before."""
    text, at, last = text.translate(NORMALIZE), 0, []
    while at < len(text):
        cut = len(text)
        if cut - at > CHUNK:
            cut = text.rfind(b" ", at, at + CHUNK)
            cut = text.find(b" ", at + CHUNK) if cut <= at else cut
            cut = len(text) if cut < 0 else cut
        words = text[at:cut].split()
        at = cut + 1
        if words:
            yield last + words, bool(last)
            last = words[-1:]


def _chunk_buckets(runs: list[tuple[int, list[bytes], bool]], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of all features in runs of words."""
    words = [w for _, run, _ in runs for w in run]
    sizes = [len(run) for _, run, _ in runs]
    first = np.cumsum([0, *sizes[:-1]])
    text = np.repeat([n for n, _, _ in runs], sizes)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    data = np.frombuffer(b" ".join(words), np.uint8)
    codes, distinct = pd.factorize(np.array([*words, None], object)[:-1])
    counted, joined = np.ones(len(words), bool), np.ones(len(words), bool)
    counted[first[[carried for _, _, carried in runs]]] = False  # the run before has counted this word
    joined[first] = False  # no pair reaches from one run into the next
    second = np.flatnonzero(joined)
    pairs, kinds = pd.factorize(codes[second - 1] * len(distinct) + codes[second])
    # equal features have equal bytes, so any of their places in the text will do
    word_place, pair_place = np.empty(len(distinct), np.int64), np.empty(len(kinds), np.int64)
    word_place[codes], pair_place[pairs] = np.arange(len(words)), second
    sums = checksums(data, np.concatenate([starts[word_place], starts[pair_place - 1]]),
                     np.concatenate([lengths[word_place], lengths[pair_place - 1] + 1 + lengths[pair_place]])) % buckets
    return (np.concatenate([text[counted], text[second]]),
            np.concatenate([sums[codes[counted]], sums[len(distinct) + pairs]]).astype(np.int64))


def feature_buckets(texts, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of every feature of ``texts`` (bytes or None), in bounded chunks."""
    runs, size = [], 0
    for number, text in enumerate(texts):
        for words, carried in _pieces(text or b""):
            runs.append((number, words, carried))
            size += sum(map(len, words))
            if size >= CHUNK:
                yield _chunk_buckets(runs, buckets)
                runs, size = [], 0
    if runs:
        yield _chunk_buckets(runs, buckets)


def bucket_counts(texts: DataFrame, buckets: int, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in feature_buckets(batch.text, buckets):
                counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": held, "n": counts[held]})

    rows = (texts.select(F.col(text_column).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n")).collect())  # a row per bucket at most
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down."""
    buckets, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """1000 times a Gumbel draw, rounded down, that depends on ``seed`` and ``doc_id`` alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, buckets: int = 10_000, percent: int = 25,
             least_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    ``target`` has the texts to resemble.  Of the N documents with at least
    ``least_words`` words, the ``percent`` * N / 100 with the highest scores are
    drawn and ranked from 1, ties to the smaller doc_id; ``rank`` is null for
    the others.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased.  Null and wordless texts have no
    features and weight 0.  Repeated rows are ranked one after the other.  Rows
    without a doc_id have no score and are never drawn.  Without target texts,
    frequent buckets have low gains.  Other columns of ``docs`` are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches):
        for batch in batches:
            n, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for text, found in feature_buckets(batch.text, buckets):
                n += np.bincount(text, minlength=len(batch))
                np.add.at(total, text, gains[found])
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_words": (n + 1) // 2, "n_features": n,
                                "weight": total // np.maximum(n, 1)})

    weighed = materialize(docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                          .mapInPandas(weigh, "doc_id string, n_words long, n_features long, weight long")
                          .withColumn("doc_id", F.col("doc_id").cast("long"))
                          .withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))))
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = weighed.where(able).count() * percent // 100
    ordered = assign_keys(weighed, [(~able).cast("int"), -F.col("score"), "doc_id"], "rank")
    return ordered.select("doc_id", "n_words", "n_features", "weight", "score",
                          F.when(able & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with their columns unchanged.

    Rows that share a doc_id are drawn together if one of them is.
    """
    drawn = resample(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"] == drawn["_drawn"], "left_semi")
