import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starhouse.llm import mixing, token_files
from tests.llm.samples import no_documents, odd_documents, prose, row

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_targets(sizes, weights=(5, 2, 1)):
    """Targets by resharing the excess until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, target, still = 1.5 * sum(sizes.values()), {}, set(order)
    while still:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in still) for s in still}
        full = {s for s in still if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in full}
        still -= full
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [row(100 + i, prose(rng, rng.randint(0, 300)), source=f"s{min(i % 13, 7)}") for i in range(400)]
    docs = odd_documents(spark, rows)
    got = mixing.mix_sources(docs, block_words=16, shard_words=5000).collect()
    texts, words = defaultdict(int), {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    for r in docs.collect():
        texts[r.source] += len((r.text or "").encode().split())
    want, taken = shared_targets(texts), defaultdict(int)
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in got:
        assert r["size"] == words[r.doc_id] and 0 <= r.taken <= 2 * r["size"] and r.source_size == texts[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert len(got) == docs.count()
    for s, t in want.items():
        assert abs(taken[s] - t) <= 8 * (1 + texts[s] // 5000)
    again = mixing.mix_sources(docs.repartition(5), block_words=16, shard_words=5000)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))
    assert mixing.mix_sources(no_documents(spark)).count() == 0


@pytest.mark.parametrize("targets", [[703.0, 410.0, 95.0, 12.0], [7.9] * 9, [8.1] * 9, [5000.0, 7.0, 7.0, 7.0, 7.0, 7.0], [0.0], []])
def test_quotas_are_the_highest_quotients(spark, targets):
    shards = spark.createDataFrame([(None if i == 1 else f"s{i}", 0, t) for i, t in enumerate(targets)], "source string, shard long, target double")
    got = {r.source: r.blocks for r in mixing.block_quotas(shards, 16).collect()}
    left, want = round(sum(targets) / 16), [0] * len(targets)
    order = sorted(range(len(targets)), key=lambda i: (i != 1, i))  # ties go to a null source first
    for _ in range(left):
        want[max(order, key=lambda i: targets[i] / (2 * want[i] + 1))] += 1
    assert [got[None if i == 1 else f"s{i}"] for i in range(len(targets))] == want


def test_a_source_without_words(spark):
    docs = spark.createDataFrame([(1, None, "empty"), (2, "", "empty"), (3, "a b c d", "full")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.taken) for r in mixing.mix_sources(docs, block_words=1).collect()} == {(1, 0), (2, 0), (3, 6)}


def test_mixed_documents_repeat_whole_rows(spark):
    docs = odd_documents(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    known = {tuple(r) for r in docs.collect()}
    rows = [tuple(r) for r in mixed.collect()]
    assert rows and set(rows) <= known


@pytest.mark.parametrize("values", [[], [0], [2 ** 60, 7, 2 ** 62, 2 ** 63 - 1, 0], list(range(5000)), [0] * 1000])
def test_packing_round_trip(values):
    assert token_files.unpack(token_files.pack(np.array(values, np.uint64))).tolist() == values


def test_words_are_encoded_as_in_whole_texts(monkeypatch):
    from tokenizers import Tokenizer
    rng, tokenizer = random.Random(4), Tokenizer.from_file(TOKENIZER)
    parts = ["word", "Éa", "ß", "ŉ", "K", "don't", "'s", "'", "!!", "$$$", ".,", "12", "_", "`", "[x]", "^", "\n", " ", "  ", "\t", "é", "日本", "<|endoftext|>"]
    texts = [None, "", *["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(5000)]]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(token_files.WordEncoder, "CHUNK", 1000)
    assert [ids.tolist() for ids in token_files.WordEncoder(TOKENIZER).encode(texts)] == want


def test_token_files_hold_every_document_in_order(spark):
    from tokenizers import Tokenizer
    # made-up texts with special tokens, joined and accented letters and unusual blanks
    odd = ["don't we'll <|endoftext|> a<|startoftext|>b", "É é. É, 12.5", "x y\t\x0bz", "İ ŉ ΣΑΣ.", "😀👍🏽 a.b Word, WORD. word"]
    docs = odd_documents(spark, [row(60 + i, t) for i, t in enumerate(odd)])
    got = token_files.read_documents(token_files.write_tokens(docs, TOKENIZER, 2, block_tokens=50)).collect()
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got)) == want
    assert token_files.read_documents(token_files.write_tokens(no_documents(spark), TOKENIZER, 2)).count() == 0


def test_pipeline_stages_pass_documents_on(spark, data_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, f"{data_dir}/odd"))
        assert kept.columns == docs.columns
        sizes.append(kept.count())
        docs = kept
    assert 1000 > sizes[0] > sizes[1] > sizes[2] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/odd").count() == sizes[3]
