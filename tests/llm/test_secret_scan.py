"""All credentials in these tests are made up."""

import random
import re

from starhouse.llm import secret_scan
from tests.llm.samples import no_documents, odd_documents, prose, row

PLAIN = [
    ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m: len(m[2]) >= 8),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]


def plain_spans(text):
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, passes) in enumerate(PLAIN)
             for m in re.finditer(pattern, text or "") if passes(m)]
    return ",".join(s for _, _, s in sorted(found))


def key(rng):
    return "gk_" + "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(24))


def test_exact_spans_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["password", "PassWD", "secret", "toKen", "token", "api_key", "APIKEY", "'", '"', " ", "  ", ":", "=", "==", "abc123", "hunter2.x", "é",
             "AKIA", "AKIAIOSFODNN7", "EXAMPLE", "0123456789abcdef", "deadbeef", "\n", "-", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b, _ in secret_scan.exact_spans(text)) == plain_spans(text), text


def test_strings_in_the_format_of_known_credentials_are_found(spark):
    rng = random.Random(2)
    labelled = [row(100 + i, f"{prose(rng, 9)} token = {key(rng)} {prose(rng, 3)} report-{rng.randint(2000, 2030)}-{prose(rng, 1)}-notes") for i in range(150)]
    bare = [row(500 + i, f"{prose(rng, 5)} {key(rng)} {prose(rng, 5)}") for i in range(50)]
    clean = [row(600 + i, f"see report-{2000 + i}-{prose(rng, 1)}-notes, version 12.{i}.0-beta") for i in range(50)]
    docs = odd_documents(spark, labelled + bare + clean)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = secret_scan.find_secrets(docs).collect()
    assert len(rows) == docs.count()
    got = {r.doc_id: r for r in rows}
    assert all(r.base == plain_spans(texts[r.doc_id]) and r.n_assign == ("token =" in (texts[r.doc_id] or "")) for r in rows)
    assert all(got[i].spans == got[i].base for i in got if i < 500 or i >= 600)
    for i in range(500, 550):
        start = texts[i].index("gk_")
        assert got[i].spans == f"format:{start}:{start + 27}"


def test_without_known_credentials_nothing_is_added(spark):
    docs = odd_documents(spark, [row(100, "build a1b2c3d4e5f6g7h8")])
    assert secret_scan.find_secrets(docs).where("spans <> ''").count() == 0
    assert secret_scan.find_secrets(no_documents(spark)).count() == 0


def test_states_of_the_prefix_tree_are_merged():
    rng = random.Random(3)
    made = ["id" + "".join(rng.choice("01") for _ in range(12)) for _ in range(300)]
    automaton = secret_scan.Automaton(made)
    reached, border = {0}, [0]
    while border:
        border = [to for state in border for _, to in automaton.moves[state].values() if to not in reached and not reached.add(to)]
    assert len(reached) <= 12  # the tree has thousands
    alike, other = automaton.bits("id010011010011"), automaton.bits("di010011010011")
    assert alike < 20 < other
