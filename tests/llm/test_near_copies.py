import random

import numpy as np
import pytest
import xxhash

from starhouse.llm import fuzzy_lines, near_vectors, repeated_passages, simhash
from starhouse.llm.components import connected_components
from tests.llm.samples import word, no_documents, odd_documents, prose, row


def groups(nodes, links):
    """Smallest reachable node of each node, one link at a time."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (201, 200), (200, 201)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long"))
    want = groups({n for p in links for n in p}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: want[n] for n in linked}


def test_thresholds_take_the_cheapest_partitions():
    cost, chosen = simhash.allot_thresholds([[5, 50, 500], [1, 2, 90], [9, 99, 999]], 2)
    assert (cost, chosen) == (7, [0, 1, -1])


@pytest.mark.parametrize("bucket_pairs", [0, 2_000])
def test_fingerprints_link_like_brute_force(spark, monkeypatch, bucket_pairs):
    monkeypatch.setattr(simhash, "BUCKET_PAIRS", bucket_pairs)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:20]:
        for _ in range(6):
            near = base
            for _ in range(rng.randint(1, 3)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    links = simhash.near_links(spark.createDataFrame(rows, "rep long, fp long"), 2).collect()
    close = [(a, b) for a, p in rows for b, q in rows if a < b and ((p ^ q) & (1 << 64) - 1).bit_count() <= 2]
    nodes = [i for i, _ in rows]
    assert groups(nodes, [(r.a, r.b) for r in links]) == groups(nodes, close)


def test_near_duplicates_of_odd_documents(spark):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_documents(spark)).collect()}
    by_id = {i: (f, c) for i, f, c in got}
    assert [by_id[i] for i in (1, 2, 3)] == [("0" * 16, 1)] * 3
    assert by_id[5][1] == by_id[4][1] == 4 and by_id[8][0] == f"{xxhash.xxh64_intdigest(b'ein', 42):016x}"
    assert simhash.near_duplicates(no_documents(spark)).count() == 0
    kept = simhash.one_of_each_group(odd_documents(spark))
    assert {1, 4, 7, 8, 9} <= {r.doc_id for r in kept.collect()} <= {1, 4, 6, 7, 8, 9}
    assert kept.columns == odd_documents(spark).columns


@pytest.mark.parametrize("shard_passages", [1, 1000])
def test_repeated_passages_like_brute_force(spark, shard_passages):
    rng = random.Random(8)
    shared = [prose(rng, 70) for _ in range(4)]
    texts = [" ".join(prose(rng, rng.randint(0, 40), "abc") if rng.random() < 0.5 else rng.choice(shared)
                      for _ in range(6)) for _ in range(25)] + ["same " * 130, "x " + "same " * 60, "a b " * 60, "b a " * 60]
    docs = odd_documents(spark, [row(10 + i, t) for i, t in enumerate(texts)])
    words = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    first = {}
    for doc_id, w in words:
        for i in range(len(w) - 49):
            key = tuple(w[i:i + 50])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = []
    for doc_id, w in words:
        keep = [True] * len(w)
        for i in range(len(w) - 49):
            if first[tuple(w[i:i + 50])] < doc_id:
                keep[i:i + 50] = [False] * 50
        want.append((doc_id, len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep) if k).decode()))
    got = repeated_passages.without_repeats(docs, shard_passages=shard_passages)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert repeated_passages.without_repeats(no_documents(spark)).count() == 0


def test_fuzzy_lines_keep_the_first_of_each_group(spark):
    rng = random.Random(2)
    line = prose(rng, 40)
    near = line.replace(line.split()[20], "changed", 1)
    docs = odd_documents(spark, [row(20, f"{line}\n\n{prose(rng, 40)}"), row(21, f"own text\n{near}"), row(22, f"{line}\n{near}\nown text")])
    got = {r.doc_id: (r.n_lines, r.removed) for r in fuzzy_lines.removed_lines(docs).collect()}
    assert got[20] == (2, []) and got[21] == (2, [1]) and got[22] == (3, [0, 1, 2])
    assert got[4] == (1, []) and got[6] == (1, [0]) and 2 not in got
    left = {r.doc_id: r.text for r in fuzzy_lines.without_fuzzy_lines(docs).collect()}
    assert left[21] == "own text" and left[22] == "" and left[1] is None and left[3] == " \n\t "
    assert fuzzy_lines.removed_lines(no_documents(spark)).count() == 0


def kept_lines(lines, least=0.8):
    """The first line of each group that similar pairs connect, by comparing all pairs."""
    sets = [{x[i:i + 9] for i in range(len(x) - 8)} for x in (line.lower().ljust(9) for line in lines)]
    group = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and len(a & b) >= least * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i for i, g in enumerate(group) if i == g}


def made_up_lines(rng):
    base = prose(rng, 60).split()
    chain = []
    for k in range(120):  # each line is like the one before, but the last is unlike the first
        base[k % 60] = word(rng)
        chain.append(" ".join(base))
    urls = [f"https://example.com/reports/{2000 + rng.randrange(30)}/{prose(rng, 8).replace(' ', '-')}" for _ in range(30)]
    signs = "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(40))
    solid = [signs[:12] + "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(30)) for _ in range(10)]  # same start only
    solid += [signs[:k] + "\u4E00" + signs[k + 1:] for k in (0, 1, 38, 39)]
    return chain, urls + [u + "?" for u in urls[:9]] + solid + ["a", "A", "b c", "B c.", "x" * 9000, "x" * 9001]


def test_similar_lines_equal_brute_force():
    chain, others = made_up_lines(random.Random(8))
    lines = others + chain
    random.Random(9).shuffle(lines)
    group = list(range(len(lines)))
    for i, j in fuzzy_lines.similar_lines(lines, 0.8):
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    assert {i for i, g in enumerate(group) if i == g} == kept_lines(lines)


@pytest.mark.parametrize("block_chars", [1 << 22, 3000])
def test_line_groups_equal_brute_force(spark, block_chars):
    chain, others = made_up_lines(random.Random(8))
    lines = chain + others
    docs = spark.createDataFrame([row(i, x) for i, x in enumerate(lines)], odd_documents(spark).schema)
    got = {r.doc_id for r in fuzzy_lines.fuzzy_line_groups(docs, block_chars=block_chars).where("kept").collect()}
    assert got == kept_lines(lines)
    assert len(got & set(range(120))) == 1


def test_lines_are_signed_where_they_are_read(spark):
    lines = fuzzy_lines.document_lines(spark.createDataFrame([row(i, "the same line\nanother line") for i in range(40)],
                                                             odd_documents(spark).schema).coalesce(1))
    signed = fuzzy_lines.signed_lines(lines.select("id", "line"), 9)
    assert "Exchange" not in signed._jdf.queryExecution().executedPlan().toString()
    assert signed.count() == signed.distinct().count() == 2 * 9


def test_a_document_column_named_like_a_result(spark):
    docs = odd_documents(spark).withColumnRenamed("component", "removed")
    left = fuzzy_lines.without_fuzzy_lines(docs)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_near_vectors_like_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((300, 16))
    x[100:160] = x[0] + 0.25 * rng.standard_normal((60, 16))
    x[160:180] = x[1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept int")
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_duplicate_vectors(vectors, shard_rows=40).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = groups(range(300), np.argwhere(near).tolist())
    assert {i: (int(near[i].sum()) - 1, want[i], want[i] == i) for i in range(300)} == {i: got[i] for i in range(300)}
    assert all(got[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))
    assert near_vectors.near_duplicate_vectors(vectors.limit(0)).count() == 0
