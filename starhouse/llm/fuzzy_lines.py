"""Remove near-copies of lines.

The shingles of a line are its runs of nine characters, one from every place.  Minima
of many hashes over them form its signature, and lines that agree on three minima of a
band may be similar.  Such candidates are first joined into groups, which takes no
texts.  Each line then goes to its group once, where exact Jaccard similarities
decide which lines are near-copies.  Of all lines that these connect, one stays.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.sources.scratch import materialize

SHINGLE = 9
ROWS = 3
#: So few lines that their shingles stay in the processor's cache.
SIGNED_AT_ONCE = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, start of each line's) of all shingles; a shorter line is padded with blanks.  Case does not count."""
    lines = [line.lower().ljust(SHINGLE) for line in lines]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashes, width = codes, 1  # a polynomial in the characters, doubled in width as long as it fits
    while width < SHINGLE:
        more = width if 2 * width <= SHINGLE else 1
        hashes = hashes[:-more] * np.uint64(pow(int(_MIX), more, 1 << 64)) + (hashes if more == width else codes[width:])[-len(hashes) + more:]
        width += more
    hashes = (hashes ^ hashes >> _SHIFT) * _MIX
    hashes ^= hashes >> _SHIFT
    ends = np.cumsum(sizes)
    inside = np.ones(len(codes), bool)  # no shingle reaches into the next line
    for i in range(1, SHINGLE):
        inside[ends - i] = False
    counts = sizes - SHINGLE + 1
    return hashes[inside[:len(hashes)]], np.cumsum(counts) - counts


def band_keys(lines: list[str], bands: int) -> np.ndarray:
    """A row per line with a key for each band: a hash of the band's number and its minima."""
    hashes, starts = shingle_hashes(lines)
    hashes = hashes.astype(np.uint32)  # a product with an odd factor puts 32-bit hashes into a new order
    draw = random.Random(11)
    keys = np.empty((len(lines), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(lines), band + 1, np.uint64)
        for _ in range(ROWS):
            order = hashes * np.uint32(draw.getrandbits(32) | 1)
            key = (key ^ np.minimum.reduceat(order, starts)) * _MIX
            key ^= key >> _SHIFT
        keys[:, band] = key
    return keys.view(np.int64)


def similar_lines(lines: list[str], least: float) -> list[tuple[int, int]]:
    """Links that connect all lines whose shingle sets have a Jaccard similarity of ``least`` or more.

    Every link joins two similar lines.  A line that is already connected is not
    compared with the lines that are too, so many near-copies cost little
    more than one comparison each.
    """
    hashes, starts = shingle_hashes(lines)
    owners = np.repeat(np.arange(len(lines)), np.diff(starts, append=len(hashes)))
    codes = np.unique(hashes, return_inverse=True)[1]
    pairs = np.unique(owners * len(hashes) + codes)  # sets: each shingle once per line, by line
    owners, codes = pairs // len(hashes), pairs % len(hashes)
    sizes = np.bincount(owners, minlength=len(lines))
    ends = np.cumsum(sizes)
    links, left, marked = [], np.arange(len(lines)), np.zeros(len(hashes), bool)
    left_owners, left_codes = owners, codes
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            line = reached.pop()
            own = codes[ends[line] - sizes[line]:ends[line]]
            marked[own] = True
            common = np.bincount(left_owners[marked[left_codes]], minlength=len(lines))[left]
            marked[own] = False
            near = common >= least * (sizes[line] + sizes[left] - common)
            found = left[near].tolist()
            if found:
                links += [(line, other) for other in found]
                reached += found
                left = left[~near]
                still = np.zeros(len(lines), bool)
                still[left] = True
                kept = still[left_owners]
                left_owners, left_codes = left_owners[kept], left_codes[kept]
    return links


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, id) for every line with a word; equal lines have equal ids."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (lines.where(F.col("line").rlike(r"\S"))
            .withColumn("id", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))))


def signed_lines(lines: DataFrame, bands: int) -> DataFrame:
    """(id, key) for every band of the ``lines`` (id, line).

    Lines stay in their tasks until they are signed, so no texts are shuffled.  Copies of a
    line are signed once a batch; those of other batches bring equal keys, which link nothing.
    """
    def keys(batches):
        for batch in batches:
            once = batch.drop_duplicates(["a", "b"])
            for at in range(0, len(once), SIGNED_AT_ONCE):
                part = once.iloc[at:at + SIGNED_AT_ONCE]
                yield pd.DataFrame({"a": part.a.to_numpy().repeat(bands), "b": part.b.to_numpy().repeat(bands),
                                    "key": band_keys(part.line.tolist(), bands).ravel()})

    return (lines.select("id.a", "id.b", "line").mapInPandas(keys, "a long, b long, key long")
            .select(F.struct("a", "b").alias("id"), "key"))


def _candidate_groups(lines: DataFrame, bands: int) -> DataFrame:
    """(node, component) of the lines that share a band with another line."""
    lead = F.min("id").over(Window.partitionBy("key"))
    return connected_components(signed_lines(lines, bands).select(F.col("id").alias("a"), lead.alias("b")).where("a <> b").distinct())


def _similar_links(lines: DataFrame, groups: DataFrame, least: float, block_chars: int) -> DataFrame:
    """Links (a, b) that connect all similar lines of the same candidate group.

    A group of more than ``block_chars`` characters is dealt to blocks, and every two blocks
    meet in a task of their own.
    """
    texts = materialize(lines.join(groups, F.col("id") == F.col("node")).groupBy("id")
                        .agg(F.first("component").alias("component"), F.first("line").alias("line")))
    sizes = texts.groupBy("component").agg(F.ceil(F.sum(F.length("line")) / block_chars).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (texts.join(sizes, "component").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("component", F.least("block", "other"), F.greatest("block", "other"))
             .agg(F.collect_list(F.struct("id", "line")).alias("t")).where("size(t) > 1"))

    def link(batches):
        for batch in batches:
            found = []
            for a, b, texts in zip(batch.a, batch.b, batch.line):
                found += [(a[i], b[i], a[j], b[j]) for i, j in similar_lines(list(texts), least)]
            yield pd.DataFrame(found, columns=["xa", "xb", "ya", "yb"], dtype="int64")

    links = dealt.select("t.id.a", "t.id.b", "t.line").mapInPandas(link, "xa long, xb long, ya long, yb long")
    return links.select(F.struct(F.col("xa").alias("a"), F.col("xb").alias("b")).alias("a"),
                        F.struct(F.col("ya").alias("a"), F.col("yb").alias("b")).alias("b"))


def fuzzy_line_groups(docs: DataFrame, least: float = 0.8, bands: int = 9, block_chars: int = 1 << 22) -> DataFrame:
    """(doc_id, line_no, kept) for every line with a word.

    Lines are near-copies if their shingle sets have a Jaccard similarity of at
    least ``least``; equal lines always are.  Of all lines that such pairs
    connect, the one with the smallest doc_id and line number is kept.  Two lines of
    similarity 0.8 share none of nine bands in 2 of 1,000 cases; closer ones are
    missed less often, and lines with further near-copies hardly ever.

    Blank lines and null texts give no rows.  Rows without a doc_id are left out.
    """
    lines = document_lines(docs.where("doc_id is not null").select("doc_id", "text"))
    texts = lines.select("id", "line")
    groups = connected_components(_similar_links(texts, _candidate_groups(texts, bands), least, block_chars))
    places = materialize(lines.select("doc_id", "line_no", "id").join(groups, F.col("id") == F.col("node"), "left")
                         .select("doc_id", "line_no", F.coalesce("component", "id").alias("group")))
    first = places.groupBy("group").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return places.join(first, "group").select("doc_id", "line_no", (F.struct("doc_id", "line_no") == F.col("first")).alias("kept"))


def removed_lines(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, n_lines, n_removed, removed): per document, the numbers (from 0) of the lines to remove.

    Documents without any word are not returned.
    """
    lines = fuzzy_line_groups(docs, **options)
    return lines.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("kept")).alias("n_removed"),
                                       F.sort_array(F.collect_list(F.when(~F.col("kept"), F.col("line_no")))).alias("removed"))


def without_fuzzy_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with near-copies of lines taken out of ``text``; other columns are unchanged."""
    removed = removed_lines(docs, **options).where("n_removed > 0").select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(removed, docs["doc_id"] == removed["_id"], "left").withColumn("text", text).select(*docs.columns)
