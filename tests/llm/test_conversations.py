"""All conversations in these tests are made up."""

import hashlib
import random
from functools import cache

from starhouse.llm import conversations

BLANKS = " \t\n\x0b\f\r"


def plain_repair(turns):
    """Faults, cheapest edits and repaired turns of ordered (turn, role, text), by plain recursion."""
    faults, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(BLANKS)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    def follow(done, role):  # the initials written so far, shortened to what matters
        word = done + role
        return {"s": "s", "u": "u", "su": "u", "ua": "a", "au": "u"}.get(word[-2:])

    @cache
    def best(i, done, inserted=0):
        options = [(0, "", ())] if i == len(turns) and done in ("", "a") else []
        chosen = "a" if done == "u" else "u"
        if inserted < 3:
            c, e, t = best(i, follow(done, chosen), inserted + 1)
            options.append((c + 5, "I" + e, ({"u": "user", "a": "assistant"}[chosen] + ":",) + t))
        if i < len(turns):
            _, role, text = turns[i]
            c, e, t = best(i + 1, done)
            options.append((c + 2, "D" + e, t))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                if role[:1] in ("s", "u", "a") and follow(done, role[:1]) and not (role[:1] == "s" and done):
                    c, e, t = best(i + 1, follow(done, role[:1]))
                    options.append((c + more, "K" + e, (f"{role}:{text}",) + t))
                c, e, t = best(i + 1, follow(done, chosen))
                options.append((c + more + 1, "R" + e, ({"u": "user", "a": "assistant"}[chosen] + f":{text}",) + t))
        return min(options) if options else (10**9, "", ())

    for i in reversed(range(len(turns) + 1)):  # from the end, which keeps the recursion flat
        for done in ("", "s", "u", "a"):
            best(i, done)
    cost, audit, repaired = best(0, "")
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest() if repaired else None)


def made_up(rng, n):
    turn, rows = 0, []
    for _ in range(n):
        turn += rng.choice([1, 1, 1, 2])
        rows.append((turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                     rng.choice(["Yes.", "No!", f"Turn {turn}.", f"Turn {turn}?", f"cut {turn}", "", " \n"])))
    return rows


def repaired(spark, rows, schema="conv_id long, turn long, role string, text string, cost string", **options):
    turns, report = conversations.repair(spark.createDataFrame([(*r, "x") for r in rows], schema), **options)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(turns).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in report.collect()}


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(5)
    talks = {i: made_up(rng, rng.randint(1, 9)) for i in range(150)}
    rows = [(i, *turn) for i, talk in talks.items() for turn in talk]
    rng.shuffle(rows)
    want = {i: plain_repair(talk) for i, talk in talks.items()}
    assert repaired(spark, rows) == want
    assert repaired(spark, rows, block_bits=1) == want  # states and costs cross the borders of blocks


def test_long_conversation_in_many_blocks(spark):
    talk = made_up(random.Random(6), 300)
    rows = [(1, *turn) for turn in talk]
    assert repaired(spark, rows, block_bits=4) == repaired(spark, rows) == {1: plain_repair(talk)}


def test_sound_and_empty_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    text = "system:Be brief.\nuser:Hi!\nassistant:Hello."
    assert repaired(spark, rows) == {1: (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(text.encode()).hexdigest())}
    assert repaired(spark, []) == {}


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 4, "user", "Hi."), (2, None, "user", "x" * 300_000), (None, 1, "user", "Hi.")]
    got = repaired(spark, rows)
    assert got[1][:7] == (0, 1, 1, 0, 2, 2 + 2 + 2, "DDD")
    assert got[2][:7] == (0, 0, 0, 1, 0, 2, "D")
    assert set(got) == {1, 2}
