"""Token ids of documents in compact, block-wise readable files.

Ids are packed by Simple-8b: every 64-bit word holds a 4-bit selector and as
many ids of equal width as fit in the other 60 bits.  A value of 60 bits or more
is escaped: a word with selector 15 is followed by the value itself.  A file is
a Parquet table with one row per block.  A block has whole documents, their ids
and lengths, the packed words, and its place (shard, block), from which the
position of its first id in the corpus follows; any block can be decoded alone.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.memo import Memo
from starhouse.sources.scratch import materialize

#: Ids in a word and bits of each, by selector; 15 marks an escaped value.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
BLOCK_SCHEMA = ("shard int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, words binary")


def pack(values: np.ndarray) -> bytes:
    """Simple-8b code of non-negative integers below 2**63, as little-endian words."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return b""
    # the densest selector that holds the ids from each position on
    choice = np.full(n, ESCAPE, np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        wide = np.concatenate([[0], np.cumsum(values >> np.uint64(width) != 0)])
        if n >= count:
            choice[:n - count + 1][wide[count:] == wide[:n - count + 1]] = selector
    step = np.append(COUNTS, [1, 1])[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    selectors = choice[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(selectors == ESCAPE)[:-1]])
    words = np.zeros(int(place[-1]) + 1 + (selectors[-1] == ESCAPE), np.uint64)
    words[place] = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        rows = selectors == selector
        if selector == ESCAPE:
            words[place[rows] + 1] = values[starts[rows]]
            continue
        for i in range(COUNTS[selector]):
            words[place[rows]] |= values[starts[rows] + i] << np.uint64(i * WIDTHS[selector])
    return words.astype("<u8").tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` has coded."""
    words = np.frombuffer(data, "<u8")
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.concatenate([[False], selectors[:-1] == ESCAPE]) if len(words) else np.zeros(0, bool)
    values, words, selectors = words[raw], words[~raw], selectors[~raw]  # a value is never taken for an escape
    counts = np.append(COUNTS, [0, 1])[selectors]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        first = ends[rows] - counts[rows]
        if selector == ESCAPE:
            out[first] = values
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for i in range(COUNTS[selector]):
            out[first + i] = (words[rows] >> np.uint64(i * WIDTHS[selector])) & mask
    return out


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, one distinct word at a time.

    Such a tokenizer treats the parts between blanks alike wherever they stand,
    and the letters of a part apart from the signs after them.  Each distinct word
    is therefore encoded once; the ids of a text are then gathered from one array.
    """

    #: Texts are encoded together until they have this many characters.
    CHUNK = 1 << 22

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # lower-case Latin letters are left as they are by the normalizer: only their bytes are renamed
        self.letters = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in map(chr, range(97, 0x180))
                        if c.isalpha() and c == c.lower()}
        # letters, then ASCII signs other than the apostrophe, which may start a token with letters
        self.plain_word = re.compile(f"([{''.join(map(chr, self.letters))}]+)([!-&(-/:-@\\[-`{{-~]*)").fullmatch
        self.signs = Memo(self._ids)
        self.stems = Memo(self._stem)
        self.words = Memo(self._word)

    # the ids of words are kept as 32-bit integers in bytes

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, stem: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(stem.translate(self.letters))]).tobytes()

    def _word(self, word: str) -> bytes:
        plain = self.plain_word(word.lower())
        return self.stems[plain[1]] + self.signs[plain[2]] if plain else self._ids(word)

    def _encode_chunk(self, texts: list[str]) -> list[np.ndarray]:
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        codes, distinct = pd.factorize(np.array([*chain.from_iterable(parts), None], object)[:-1])
        ids = [self.words[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        known = np.frombuffer(b"".join(ids), np.uint32)
        counts = sizes[codes]
        ends = np.cumsum(counts)
        offsets = (np.cumsum(sizes) - sizes)[codes] - (ends - counts)
        tokens = known[np.arange(ends[-1]) + np.repeat(offsets, counts)]
        return np.split(tokens, ends[np.cumsum([len(p) for p in parts]) - 1][:-1])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= self.CHUNK:
                yield from self._encode_chunk(held)
                held, size = [], 0
        if held:
            yield from self._encode_chunk(held)


_ENCODERS: dict[str, WordEncoder] = {}  # one per worker process and file


def _encoder(tokenizer_file: str) -> WordEncoder:
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None,
                 block_tokens: int = 1 << 16) -> DataFrame:
    """Encode whole texts and write them as packed blocks in ascending doc_id order.

    ``end_id`` follows every document.  Null texts are empty; repeated doc_ids
    are written as often as they occur, documents without an id first.  With
    ``path`` the files go to that new folder, else to the shared checkpoint
    folder.  Returns the written table.

    Documents are range-partitioned by id (equal ids are spread by a hash of
    the text and a counter) and encoded where they land, so texts move once and
    a task holds one block at a time.
    """
    tokenizer_file = os.path.abspath(tokenizer_file)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "_text_hash", "_spread"]
    ranged = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .withColumn("_text_hash", F.xxhash64("text")).withColumn("_spread", F.monotonically_increasing_id())
              .repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .select(F.spark_partition_id().alias("shard"), "doc_id", "text"))

    def blocks(batches):
        encoder, block, shard = _encoder(tokenizer_file), 0, 0
        ids, lengths, held, size = [], [], [], 0

        def row():
            return pd.DataFrame({"shard": [shard], "block": [block], "n_tokens": [size], "doc_ids": [ids],
                                 "lengths": [lengths], "words": [pack(np.concatenate(held))]})

        for batch in batches:
            for shard, doc_id, tokens in zip(batch.shard, batch.doc_id.astype(object), encoder.encode(batch.text)):
                tokens = np.append(tokens, np.uint32(end_id))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(tokens))
                held.append(tokens)
                size += len(tokens)
                if size >= block_tokens:
                    yield row()
                    ids, lengths, held, size, block = [], [], [], 0, block + 1
        if held:
            yield row()

    packed = ranged.mapInPandas(blocks, BLOCK_SCHEMA)
    if path is None:
        return materialize(packed)
    packed.write.mode("errorifexists").parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_documents(files: DataFrame) -> DataFrame:
    """Decode packed blocks: (doc_id, start, n_tokens, ids_crc32) per document.

    ``start`` counts the ids of all documents before it.  The ids of a document
    lie together in its block; ``ids_crc32`` is their checksum as 32-bit words.
    """
    def before(rows, keys, order):
        total = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return rows.select(*keys, (total - F.col("n_tokens")).alias("before"))

    heads = files.select("shard", "block", "n_tokens")
    shards = before(heads.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")), ["shard"], Window.orderBy("shard"))
    within = before(heads, ["shard", "block"], Window.partitionBy("shard").orderBy("block"))
    starts = within.join(shards.withColumnRenamed("before", "earlier"), "shard").select(
        "shard", "block", (F.col("before") + F.col("earlier")).alias("start"))

    def decode(batches):
        for batch in batches:
            for start, ids, lengths, words in zip(batch.start, batch.doc_ids, batch.lengths, batch.words):
                ends = np.cumsum(np.asarray(lengths, np.int64))
                tokens = unpack(words).astype("<u4")
                firsts = ends - lengths
                sums = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(firsts.tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(i) else int(i) for i in ids], "Int64"),
                                    "start": start + firsts, "n_tokens": lengths, "ids_crc32": sums})

    return (files.join(starts, ["shard", "block"]).select("start", "doc_ids", "lengths", "words")
            .mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))
