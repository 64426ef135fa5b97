import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from starhouse.llm import resampling
from tests.llm.samples import no_documents, odd_documents, prose, row

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, target):
    held, wanted = (Counter(f for t in texts for f in plain_features(t)[1]) for texts in (docs.values(), target))
    all_held, all_wanted = sum(held.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_held + 10000) / ((held[b] + 1) * (all_wanted + 10000))))
    out, able = {}, []
    for doc_id, text in docs.items():
        words, found = plain_features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(words), len(found), weight, score, None]
        if len(words) >= 20:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        out[doc_id][-1] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_draw_equals_a_plain_count(spark):
    rng = random.Random(1)
    texts = [(prose(rng, rng.randint(0, 60)) + rng.choice(["", ". Été, ÉTÉ 9x!", "\x00a\x7fb"])).title() for _ in range(200)]
    docs = odd_documents(spark, [row(100 + i, t) for i, t in enumerate(texts)]).dropDuplicates(["doc_id"])
    target = ["Abc def. " + prose(rng, 50), None, ""]
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got == plain_resample({r.doc_id: r.text for r in docs.collect()}, target)


def test_chunks_do_not_change_features(monkeypatch):
    rng = random.Random(2)
    texts = [prose(rng, 300).encode(), None, b"", ("lang" * 100 + " " + prose(rng, 40)).encode(), "é".encode()]

    def counts():
        return Counter((t, b) for texts_, found in resampling.feature_buckets(texts, 10000) for t, b in zip(texts_.tolist(), found.tolist()))

    want = Counter((i, b) for i, t in enumerate(texts) for b in plain_features((t or b"").decode())[1])
    assert counts() == want
    monkeypatch.setattr(resampling, "CHUNK", 50)
    assert counts() == want


def test_checksums_of_all_lengths():
    data = np.random.default_rng(0).integers(0, 256, 2000).astype(np.uint8)
    starts, lengths = np.arange(600), np.arange(600) % 300 + 1
    assert resampling.checksums(data, starts, lengths).tolist() == [
        zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts.tolist(), lengths.tolist())]


def test_drawn_documents_resemble_the_target(spark):
    rng = random.Random(3)
    docs = odd_documents(spark, [row(100 + i, prose(rng, 40, "ab" if i % 2 else "yz")) for i in range(200)])
    target = spark.createDataFrame([(prose(rng, 2000, "ab"),)], "text string")
    drawn = resampling.drawn_documents(docs, target)
    assert drawn.columns == docs.columns
    alike = [r.doc_id % 2 for r in drawn.collect() if r.doc_id >= 100]
    assert len(alike) > 40 and sum(alike) > 0.8 * len(alike)


def test_no_documents_and_repeated_rows(spark):
    none = no_documents(spark)
    assert resampling.resample(none, none).count() == 0
    docs = odd_documents(spark, [row(None, "w " * 30)])
    rows = resampling.resample(docs, none, percent=100).collect()
    assert len(rows) == docs.count()
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 6)) and sum(r.doc_id == 5 and r.rank is not None for r in rows) == 2
    assert [r.rank for r in rows if r.doc_id is None] == [None]
