"""Repair the turn order of conversations with the cheapest edits.

A sound conversation is empty, or alternates user and assistant turns from a
user's to an assistant's, with at most one system turn before them.  Each turn
may be kept, given the other role or deleted, and empty turns may be inserted.

The cheapest edits follow from the least cost of finishing a conversation from
each turn and state on.  Those costs are worked out backwards; the edits are then
chosen forwards, always taking the first letter of the alphabet that still
leads to the least cost.  Backward costs are stored only at checkpoints, the
square root of the length apart, and worked out again between two checkpoints
when the forward walk gets there.

Turns are cut into blocks of bounded length, so that a very long conversation is
shared by many tasks.  Only a few numbers per block are brought together to
carry costs backwards and states forwards across the blocks of a conversation.
"""

from __future__ import annotations

import hashlib
from functools import cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.sources.scratch import materialize

#: Costs of deleting a turn, inserting one, keeping it and giving it another role.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Extra cost of every truncated turn that stays.
TRUNCATED_COST = 5
BLANKS = " \t\n\x0b\f\r"

# States name the turn written last: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn whose role may be chosen.
NEXT = [USER, USER, ASSISTANT, USER]
NEVER = 1 << 40


@cache
def edits_of_turn(role: str, fault: str) -> list[list[tuple[str, int, int]]]:
    """For each state: (letter, cost, state after) of the edits of a turn, by letter.

    ``role`` is the role's initial.  Blank (b) and duplicate (d) turns must go;
    truncated ones (t) cost more if they stay.
    """
    extra = TRUNCATED_COST if fault == "t" else 0
    options = []
    for state in range(4):
        found = [("D", COSTS["D"], state)]
        if fault not in ("b", "d"):
            if (state, role) in KEPT:
                found.append(("K", COSTS["K"] + extra, KEPT[state, role]))
            found.append(("R", COSTS["R"] + extra, NEXT[state]))
        options.append(found)
    return options


def _with_inserts(costs: list[int]) -> list[int]:
    """The least cost from each state if turns may be inserted first."""
    for _ in range(2):
        costs = [min(cost, COSTS["I"] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


#: The cost of finishing after the last turn: a started exchange must be completed.
END = _with_inserts([0, NEVER, NEVER, 0])


def costs_before(role: str, fault: str, after: list[int]) -> list[int]:
    """The least cost to the end from before a turn, given the one from after it."""
    return _with_inserts([min([cost + after[to] for _, cost, to in options]) for options in edits_of_turn(role, fault)])


def crossing_costs(roles: str, faults: str) -> list[int]:
    """The least cost of passing a block from each state to each state, row by row."""
    columns = []
    for end in range(4):
        costs = [0 if state == end else NEVER for state in range(4)]
        for role, fault in zip(reversed(roles), reversed(faults)):
            costs = costs_before(role, fault, costs)
        columns.append(costs)
    return [columns[end][start] for start in range(4) for end in range(4)]


def cheapest_edits(roles: str, faults: str, state: int = NONE, after: list[int] = END,
                   last: bool = True) -> tuple[int, int, list[str], list[str]]:
    """(cost, state after, edits, roles) of the alphabetically first cheapest edits of a block.

    There is one string of edits per turn: the turns inserted before it, then
    its own edit; the ``last`` block of a conversation may end with inserted
    turns.  ``roles`` has the initials of the roles written, "k" for a kept role
    and "-" for a deleted turn.
    """
    stride = isqrt(len(roles)) + 1
    costs, marks = after, {len(roles): after}
    for i in reversed(range(len(roles))):
        costs = costs_before(roles[i], faults[i], costs)
        if i % stride == 0:
            marks[i] = costs
    start, edits, written = costs[state], [], []
    for a in range(0, len(roles), stride):
        b = min(a + stride, len(roles))
        part = [marks[b]]
        for i in reversed(range(a, b)):
            part.append(costs_before(roles[i], faults[i], part[-1]))
        for i in range(a, b):
            after_turn = part[b - i - 1]
            before_turn = part[b - i]
            letters, names, done = "", "", False
            while not done:
                left = before_turn[state]
                choices = [(letter, cost + after_turn[to], to) for letter, cost, to in edits_of_turn(roles[i], faults[i])[state]]
                choices.append(("I", COSTS["I"] + before_turn[NEXT[state]], NEXT[state]))
                letter, state = min((letter, to) for letter, cost, to in choices if cost == left)
                letters += letter
                names += {"K": "k", "D": "-"}.get(letter) or " sua"[state]
                done = letter != "I"
            edits.append(letters)
            written.append(names)
    cost = start - after[state]
    while last and after[state]:
        state = NEXT[state]
        cost += COSTS["I"]
        edits[-1] += "I"
        written[-1] += " sua"[state]
    return cost, state, edits, written


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, pos, initial, text_hash, fault) with ``pos`` rising through each conversation.

    ``fault`` is b for a text without a visible character, d for a role and text
    that the conversation had before, t for a last character that ends no
    sentence, and blank for sound turns.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_hash"), F.col("_spread")]
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .withColumn("text_hash", F.md5("text")).withColumn("_spread", F.monotonically_increasing_id()))
    rows = materialize(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_spread")
                       .withColumn("pos", F.monotonically_increasing_id()))
    said = ["conv_id", "role", "text_hash"]
    repeated = rows.groupBy(*said).agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    text = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(text == "", "b").when(F.col("pos") > F.col("first"), "d")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "t").otherwise(" "))
    initial = F.substring("role", 1, 1)
    return (rows.join(repeated.drop("n"), said, "left")
            .select("conv_id", "turn", "role", "text", "pos", fault.alias("fault"),
                    F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial")))


def _in_order(value: Column) -> Column:
    """All values of a group in the order of ``block``, as one array."""
    return F.transform(F.sort_array(F.collect_list(F.struct("block", value.alias("value")))), lambda x: x["value"])


def _fold(blocks: DataFrame, values: list, function, schema: str) -> DataFrame:
    """Apply ``function`` to the ordered [block, *values] lists of every conversation of several blocks."""
    def fold(batches):
        for batch in batches:
            yield pd.DataFrame([(conv, *row) for conv, parts in zip(batch.conv_id, batch.parts) for row in function([p.tolist() for p in parts])],
                               columns=["conv_id", *[c.split()[0] for c in schema.split(", ")]])

    parts = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.concat(F.array("block"), *values))).alias("parts"))
    return parts.mapInPandas(fold, f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, {schema}")


def _costs_after(parts):
    """(block, costs after it) from the crossing costs of the blocks that follow."""
    after = END
    for block, *costs in reversed(parts):
        yield block, after
        after = [min(costs[4 * a + b] + after[b] for b in range(4)) for a in range(4)]


def _entries(parts):
    """(block, state before it) from [block, state before, state after] of all cases."""
    leads, state = {(block, before): after for block, before, after in parts}, NONE
    for block in sorted({p[0] for p in parts}):
        yield block, state
        state = leads[block, state]


def _solve_blocks(blocks: DataFrame) -> DataFrame:
    """(conv_id, block, before, after, cost, edits, written) for every block and the state it is entered in."""
    kind = blocks.schema["conv_id"].dataType.simpleString()

    def cross(batches):
        for batch in batches:
            yield pd.DataFrame({"conv_id": batch.conv_id, "block": batch.block,
                                "costs": [crossing_costs(r, f) for r, f in zip(batch.roles, batch.faults)]})

    def solve(batches):
        for batch in batches:
            rows = []
            for b in batch.itertuples():
                after = END if b.costs_after is None else list(map(int, b.costs_after))
                for state in (NONE,) if b.block == b.first else range(4):
                    cost, left, edits, written = cheapest_edits(b.roles, b.faults, state, after, b.block == b.last)
                    rows.append((b.conv_id, b.block, state, left, cost, edits, written))
            yield pd.DataFrame(rows, columns=["conv_id", "block", "before", "after", "cost", "edits", "written"])

    several = blocks.where("first < last")
    crossings = several.mapInPandas(cross, f"conv_id {kind}, block long, costs array<long>")
    after = _fold(crossings, [F.col("costs")], _costs_after, "block long, costs_after array<long>")
    solved = materialize(blocks.join(after, ["conv_id", "block"], "left")
                         .mapInPandas(solve, f"conv_id {kind}, block long, before long, after long, cost long, edits array<string>, written array<string>"))
    cases = solved.join(several.select("conv_id").distinct(), "conv_id", "left_semi")
    entries = _fold(cases, [F.array("before", "after")], _entries, "block long, entry long")
    return (solved.join(entries, ["conv_id", "block"], "left").where("before = coalesce(entry, 0)").drop("entry"))


def repair(turns: DataFrame, block_bits: int = 12) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and a report on every conversation.

    ``turns`` has conv_id, turn, role and text.  The first result has
    (conv_id, place, role, text); ``place`` orders the turns of a conversation.
    The second has (conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit): the missing turn numbers, the turns by their first fault, the
    neighbours whose roles may not follow each other, and the cost and letters
    of the edits: Delete, Insert, Keep, new Role.

    Turns stand in the order of their number, null first; turns of one number
    are ordered by role and then by a hash of the text.  Null roles and texts
    are empty.  A role counts by its first letter.  Rows without a conv_id are
    left out, and other columns are ignored.  A block has up to two to the power
    of ``block_bits`` turns.
    """
    rows = materialize(ordered_turns(turns.where("conv_id is not null")).withColumn("block", F.shiftright("pos", block_bits)))
    blocks = (rows.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("pos", "initial", "fault"))).alias("t"))
              .select("conv_id", "block", F.col("t.pos").alias("places"), F.array_join("t.initial", "").alias("roles"),
                      F.array_join("t.fault", "").alias("faults")))
    span = blocks.groupBy("conv_id").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    blocks = materialize(blocks.join(span, "conv_id"))
    solved = materialize(_solve_blocks(blocks.drop("places")).join(blocks.select("conv_id", "block", "places", "roles"), ["conv_id", "block"]))

    # pairs of neighbours inside a block, then those across two blocks
    legal = F.lit("s(?=u)|u(?=a)|a(?=u)")
    borders = F.array_join(_in_order(F.concat(F.left("roles", F.lit(1)), F.lit("-"), F.right("roles", F.lit(1)))), "")
    edits = (solved.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(_in_order(F.array_join("edits", "")), "").alias("audit"),
                                           (F.sum(F.length("roles") - F.regexp_count("roles", legal)) - 1
                                            - F.regexp_count(borders, legal)).alias("illegal")))
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = faults.join(edits, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = (solved.select(F.explode(F.arrays_zip("places", "edits", "written")).alias("t"))
             .select(F.col("t.places").alias("pos"), "t.edits", F.posexplode(F.split("t.written", "")).alias("step", "to"))
             .where("to not in ('-', '')"))
    inserted = F.substr("edits", F.col("step") + 1, F.lit(1)) == "I"
    role = F.when(F.col("to") == "k", F.col("role")).when(F.col("to") == "u", "user").otherwise("assistant")
    repaired = steps.join(rows, "pos").select("conv_id", F.struct("pos", "step").alias("place"), role.alias("role"),
                                              F.when(inserted, "").otherwise(F.col("text")).alias("text"))
    return repaired, report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation, in the order of ``place``.

    A digest has to read its turns one after the other.  They stream through
    the task of their conversation, which holds one batch at a time.
    """
    def digest(batches):
        conv, sha = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch.conv_id, batch.role, batch.text):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if sha and conv_id == conv:
                    sha.update(b"\n" + line)
                    continue
                if sha:
                    done.append((conv, sha.hexdigest()))
                conv, sha = conv_id, hashlib.sha256(line)
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if sha:
            yield pd.DataFrame([(conv, sha.hexdigest())], columns=["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
            .mapInPandas(digest, f"conv_id {kind}, sha256 string"))
