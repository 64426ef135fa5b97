"""Remove passages that an earlier document already has, by suffix automata.

A window of words is repeated if a document with a smaller doc_id has the same
words in a row.  Every window contains an anchor: the word group with the lowest
hash in it.  Equal windows have equal anchors, so the surroundings of anchors
that several texts share are all that needs comparing.  They are dealt by
anchor to shards of bounded size.  A task builds the suffix automaton of its
shard, each state knowing the first document it comes from, and streams the
surroundings through it: whenever the match is as long as a window, the state
tells where that window occurred first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.scratch import materialize

_MIX = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def group_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row, built by doubling."""
    part, span = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), 1
    out, done = None, 0

    def joined(left, left_span):
        n = len(words) - left_span - span + 1
        return left[:n] * np.uint64(pow(_MIX, span, 1 << 64)) + part[left_span:left_span + n]

    while True:
        if size & span:
            out, done = (part, span) if out is None else (joined(out, done), done + span)
        if done == size:
            break
        part, span = joined(part, span), 2 * span
    mixed = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        x, span = best(x[:-step], x[step:]), span + step
    return x


def anchors(words: list[bytes], window: int, group: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of word groups such that every window has its lowest-hashed group among them.

    Where a group repeats closely, only as many of its places are kept as
    windows need.
    """
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, width = group_hashes(words, group), window - group + 1
    lowest = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)
    values = hashes[places]
    if (values[1:] == values[:-1]).any():
        kept = [0]
        at, value = places.tolist(), values.tolist()
        for i in range(1, len(at)):
            last = kept[-1]
            if not (i + 1 < len(at) and value[last] == value[i] == value[i + 1] and at[i + 1] - at[last] <= width):
                kept.append(i)
        places, values = places[kept], values[kept]
    return places, values


class SuffixAutomaton:
    """All word sequences of some passages, with the smallest document of each."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [None]

    def _state(self, following: dict[int, int], link: int, length: int, first) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for its shorter sequences, which also end after ``state``."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, None)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, symbols: list[int], document: int) -> None:
        last = 0
        for symbol in symbols:
            target = self.next[last].get(symbol)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, symbol, target)
            else:
                new, state = self._state({}, 0, self.length[last] + 1, None), last
                while state >= 0 and symbol not in self.next[state]:
                    self.next[state][symbol] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][symbol]
                    self.link[new] = (target if self.length[target] == self.length[state] + 1
                                      else self._split(state, symbol, target))
                last = new
            if self.first[last] is None or document < self.first[last]:
                self.first[last] = document

    def finish(self) -> None:
        """Tell every state the smallest document of all longer matches that end with it."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            up, first = self.link[state], self.first[state]
            if up > 0 and (self.first[up] is None or first < self.first[up]):
                self.first[up] = first

    def first_documents(self, symbols: list[int], window: int) -> list[int | None]:
        """For each window of a text, the smallest document that has it (None: no document has)."""
        state, matched, out = 0, 0, []
        for i, symbol in enumerate(symbols):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if i >= window - 1:
                out.append(self.first[state] if matched >= window else None)
        return out


def _first_windows(window: int):
    """Per shard: the first document of every window of every passage."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        numbers: dict[str, int] = {}
        passages = [[numbers.setdefault(w, len(numbers)) for w in p.split(" ")] for p in rows.words]
        automaton = SuffixAutomaton()
        for passage, document in zip(passages, rows.first_doc.tolist()):
            automaton.add(passage, document)
        automaton.finish()
        return pd.DataFrame({"passage": rows.passage, "firsts": [automaton.first_documents(p, window) for p in passages]})

    return search


def _texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, key): equal texts have equal keys."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("key"))


def repeated_spans(docs: DataFrame, window: int = 50, group: int = 17, shard_passages: int = 1000) -> DataFrame:
    """(doc_id, key, spans): the windows to remove, as word positions where they start.

    ``spans`` is null for a document whose whole text an earlier one has.
    Documents without a repeated window are not returned.
    """
    texts = _texts(docs.where("doc_id is not null"))
    width = window - group + 1

    def find_anchors(batches):
        for batch in batches:
            found = [anchors(split_words(t), window, group) for t in batch.text]
            sizes = [len(p) for p, _ in found]
            if sum(sizes):
                yield pd.DataFrame({"a": np.repeat(batch.a.to_numpy(), sizes), "b": np.repeat(batch.b.to_numpy(), sizes),
                                    "place": np.concatenate([p for p, _ in found]),
                                    "anchor": np.concatenate([h for _, h in found]).view(np.int64)})

    owners = texts.groupBy("key").agg(F.min("doc_id").alias("owner"))
    places = materialize(texts.select("text", F.col("key.col1").alias("a"), F.col("key.col2").alias("b"))
                         .mapInPandas(find_anchors, "a long, b long, place int, anchor long"))
    shared = places.groupBy("anchor").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high")
    hits = (places.join(shared, "anchor", "left_semi").groupBy("a", "b")
            .agg(F.collect_set(F.struct("place", "anchor")).alias("places"))
            .select(F.struct(F.col("a").alias("col1"), F.col("b").alias("col2")).alias("key"), "places")
            .join(owners, "key").select(F.col("owner").alias("doc_id"), "key", "places"))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, a, text, found in zip(batch.doc_id, batch.a, batch.text, batch.places):
                words = split_words(text)
                for hit in found:
                    start = max(0, hit["place"] - width + 1)
                    passage = b" ".join(words[start:hit["place"] + window])
                    rows.append((doc_id, a, start, hit["anchor"], xxhash.xxh3_128_digest(passage), passage.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "a", "start", "anchor", "passage", "words"])

    passages = materialize(texts.join(hits, ["doc_id", "key"]).select("doc_id", F.col("key.col1").alias("a"), "text", "places")
                           .mapInPandas(cut, "doc_id long, a long, start int, anchor long, passage binary, words string"))
    distinct = materialize(passages.groupBy("anchor", "passage").agg(F.min("doc_id").alias("first_doc"), F.first("words").alias("words")))
    sizes = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("passages"))
    crowded = sizes.where(F.col("passages") > shard_passages).select("anchor")
    shards = 1 + distinct.count() // shard_passages
    firsts = (distinct.join(crowded, "anchor", "left_anti")
              .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
              .applyInPandas(_first_windows(window), "passage binary, firsts array<long>"))
    # An anchor in very many different surroundings would overfill a shard: its windows meet by a 128-bit digest instead.

    def digest(batches):
        for batch in batches:
            rows = []
            for doc_id, a, start, text in zip(batch.doc_id, batch.a, batch.start, batch.words):
                words = text.split(" ")
                rows += [(doc_id, a, start + i, xxhash.xxh3_128_digest(" ".join(words[i:i + window]).encode("utf-8", "surrogatepass")))
                         for i in range(len(words) - window + 1)]
            yield pd.DataFrame(rows, columns=["doc_id", "a", "at", "digest"])

    windows = (passages.join(crowded, "anchor", "left_semi").select("doc_id", "a", "start", "words")
               .mapInPandas(digest, "doc_id long, a long, at int, digest binary"))
    earliest = windows.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    late = windows.join(earliest, "digest").where("first_doc < doc_id").select("doc_id", "a", F.array("at").alias("at"))
    found = (passages.select("doc_id", "a", "start", "passage").join(firsts.dropDuplicates(["passage"]), "passage")
             .select("doc_id", "a", F.expr("filter(transform(firsts, (f, i) -> if(f < doc_id, start + i, null)), x -> x is not null)").alias("at"))
             .where("size(at) > 0"))
    spans = found.union(late).groupBy("doc_id", "a").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("spans"))
    copies = (texts.select("doc_id", "key").join(owners, "key").where("doc_id > owner")
              .select("doc_id", "key", F.lit(None).cast("array<int>").alias("spans")).dropDuplicates(["doc_id", "key"]))
    return copies.union(spans.join(owners, (spans.doc_id == owners.owner) & (spans.a == owners.key.col1)).select("doc_id", "key", "spans"))


def without_repeats(docs: DataFrame, window: int = 50, **options) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``, without repeated passages.

    Each word is removed that lies in a window of ``window`` words which also
    starts in a document with a smaller doc_id.  Windows are judged on the
    input.  The words left are joined by single blanks.

    Null texts have no words.  Rows without a doc_id are returned whole and
    compared with nothing; rows that repeat a doc_id do not count as earlier
    than each other.  Columns other than doc_id and text are ignored.
    """
    spans = repeated_spans(docs, window, **options).select("doc_id", "key", "spans", F.lit(True).alias("hit"))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, hit, spans in zip(batch.doc_id.astype(object), batch.text, batch.hit, batch.spans):
                words = split_words(text)
                gone = 0
                if hit is True and len(words) >= window:
                    if spans is None:
                        words, gone = [], len(words)
                    else:
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, spans, 1)
                        np.add.at(edges, np.asarray(spans) + window, -1)
                        keep = np.cumsum(edges[:-1]) == 0
                        words, gone = [w for w, k in zip(words, keep.tolist()) if k], int((~keep).sum())
                rows.append((None if pd.isna(doc_id) else int(doc_id), len(words) + gone, gone, b" ".join(words).decode("utf-8", "surrogatepass")))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])
            yield out.astype({"doc_id": "Int64"})

    return (_texts(docs).join(spans, ["doc_id", "key"], "left").select("doc_id", "text", "hit", "spans")
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, text string"))
