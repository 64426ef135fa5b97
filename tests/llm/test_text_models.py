import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm import decontamination, language, personal_data, quality
from tests.llm.samples import no_documents, odd_documents, prose, row


def test_quality_separates_junk_from_prose(spark):
    rng = random.Random(1)
    texts = [prose(rng, 80) + "." if i % 2 else f"{prose(rng, 1)} " * 80 for i in range(300)]
    docs = odd_documents(spark, [row(100 + i, t) for i, t in enumerate(texts)])
    labels = spark.createDataFrame([(100 + i, i % 2, None) for i in range(200)] + [(1, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    model = quality.learn_quality(docs, labels)
    scored = quality.with_quality(docs, model)
    assert scored.columns == docs.columns  # the clashing column is replaced
    rows = scored.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in rows if r.doc_id >= 300)
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert {i for i in kept if i >= 100} == set(range(101, 400, 2))
    assert quality.with_quality(docs, quality.learn_quality(docs, labels.limit(0))).where("score <> 0.5").count() == 0
    assert quality.good_documents(no_documents(spark), labels).count() == 0


def test_interactions_are_learned():
    x = np.random.default_rng(0).uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000], pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95


def test_code_lengths_follow_the_counts():
    # made-up counts: after "a", byte b came 3 times and c once
    grams, counts = [b"b", b"c", b"ab", b"ac"], np.array([[3], [1], [3], [1]])
    trees = language.ContextTrees(["x"], grams, counts, 1)
    bits = lambda gram: trees.bits[trees._rows_of_gram(gram)].sum()
    assert bits(b"ab") == pytest.approx(-np.log2(3 / 6))
    assert bits(b"zb") == pytest.approx(-np.log2(3 / 6))  # an unknown context costs nothing
    assert bits(b"ad") == pytest.approx(2 * -np.log2(2 / 6) + 8)  # two escapes, then any byte


def test_languages_of_held_out_documents(spark):
    rng = random.Random(2)
    alphabets = {"en": "abcde", "de": "efghij", "fr": "klmnoé"}
    rows = [row(100 + i, prose(rng, 40, alphabets[k]), k) for i, k in enumerate(list(alphabets) * 40)]
    docs = odd_documents(spark, rows)
    trees = language.learn_languages(docs.where("doc_id between 100 and 180"))
    got = {r.doc_id: r for r in language.with_language(docs, trees).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows)
    assert language.with_language(spark.createDataFrame([(1, "² ½ ①")], "doc_id long, text string"), trees).first().lang_pred == "und"
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[8].lang_pred in alphabets
    assert all(0 <= r.score <= 1 for r in got.values())
    none = language.with_language(docs, language.learn_languages(no_documents(spark)))
    assert none.where("lang_pred <> 'und'").count() == 0


def test_common_subsequence_like_the_table():
    rng = random.Random(3)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_singular_vectors_of_a_distributed_matrix(spark):
    matrix = np.random.default_rng(1).standard_normal((30, 8)) * [9, 7, 5, 3, 1, .1, .1, .1]
    rows = [(list(range(8)), r.tolist()) for r in matrix]
    axes = decontamination.randomised_axes(spark.createDataFrame(rows, "columns array<int>, weights array<double>"), 8, 4, rounds=6)
    true = np.linalg.svd(matrix)[2][:4].T
    assert np.abs(axes @ axes.T - true @ true.T).max() < 0.01


def test_copied_and_paraphrased_items_are_found(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (15, 40, 150)]
    words = items[1].split()
    loose = " ".join("other" if i % 5 == 2 and i < 33 else w for i, w in enumerate(words))
    docs = odd_documents(spark, [
        row(50, f"{prose(rng, 90)} {items[0].upper()}! {prose(rng, 33)}"), row(51, f"{prose(rng, 7)}, {loose} {prose(rng, 200)}"),
        row(52, f"{prose(rng, 501)} {items[2]}"), row(53, f"{prose(rng, 60)} {' '.join(words[:12])} {prose(rng, 60)}")])
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, " "), (None, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got == {(50, 0), (51, 1), (52, 2)}
    assert {50, 51, 52}.isdisjoint(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect())
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(no_documents(spark), benchmark).count() == 0


def test_scattered_and_partly_copied_words_are_no_match(spark):
    rng = random.Random(5)
    short = "what is the name of the city"
    scattered = " ".join(f"{w} {prose(rng, 4)}" for w in short.split())
    long_item = prose(rng, 20)
    docs = spark.createDataFrame([
        (1, scattered), (2, f"{prose(rng, 9)} What is the name of the city? {prose(rng, 9)}"), (3, "the name of the city is old"),
        (4, " ".join(long_item.split()[-5:]) + " " + prose(rng, 80)), (5, long_item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, short), (2, long_item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got == {(2, 1), (5, 2)}


def test_closest_match_compares_whole_words():
    rule = {"verbatim": 0.9, "paraphrase": 0.6, "answer_words": 1, "stretch": 1.5}
    item = np.array([7, 8, 9, 1], np.int32)  # the bytes of 1 also stand across the border of 256 and 0
    assert decontamination.closest_match(item, np.array([7, 8, 9, 256, 0], np.int32), **rule) is None
    assert decontamination.closest_match(item, np.array([7, 8, 5, 1], np.int32), **rule) == (0.75, True)


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(digits[::-1]))
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn % 10 == 0 or kind == 3 and 8 <= len(digits) <= 15):
                yield kind, *m.span()


def test_exact_patterns_match_plain_expressions():
    rng = random.Random(5)
    parts = ["a", "b_", "@", ".", "1", "12", "300", " ", "-", "+", "(", ")", "é", "4111111111111111", "@a.b", "0"]
    for _ in range(5000):  # made-up texts, none of them real personal data
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert personal_data.exact_spans(text) == list(plain_spans(text))


def test_exact_spans_are_counted_by_kind(spark):
    # made-up addresses and numbers; the first is no address for its length
    text = "0" * 5000 + ".1.1.1 and 1.2.3.4, 5.6.7.8, a@b.example, +12 345 678 90, " + "9" * 5000 + ".1.1.1"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 3, 0, 1)


def test_private_strings_are_learned_beside_exact_spans(spark):
    # credentials and addresses below are made up for this test
    rng = random.Random(6)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    rows = [row(100 + i, f"{prose(rng, 9)} password={secret()} {prose(rng, 5)} me{i}@mail.example.com page 12,345.00 {prose(rng, 3)}") for i in range(60)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(odd_documents(spark, rows)).collect()}
    for r in rows:
        found = got[r[0]]
        start = r[1].index("password=")
        at = r[1].index("me", start)
        assert found.base == f"email:{at}:{r[1].index(' page')}" and found.n_email == 1
        assert found.spans == f"{found.base},private:{start}:{start + 33}"
    assert got[1].spans == got[2].base == "" and got[1].n_card == 0
    assert personal_data.find_personal_data(no_documents(spark)).count() == 0


def test_empty_text_has_features():
    assert len(quality.text_features(None)) == len(quality.FEATURES) and np.isfinite(quality.text_features("")).all()
