"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A fingerprint has 64 bits.  To find all pairs that differ in at most ``d`` bits,
the bits are grouped into partitions and partition i gets a threshold t(i) with
sum(t(i) + 1) = d + 1: two close fingerprints then differ in at most t(i) bits
of at least one partition.  Correlated bits share a partition, and the
thresholds are those that promise the fewest candidates.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.sources.scratch import materialize

BITS = 64
#: Pairs are compared one by one in buckets that promise up to this many pairs;
#: members of larger buckets meet in the centres of small balls instead.
BUCKET_PAIRS = 2_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without any word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, total, 1 << 18):  # bounded memory for very long texts
        part = words[at:at + (1 << 18) + shingle_words - 1]
        shingles = (map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
                    if len(part) >= shingle_words else [b" ".join(part)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    value = sum(1 << i for i in np.flatnonzero(ones * 2 > total).tolist())
    return value - (1 << BITS) if value >> (BITS - 1) else value


def with_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as long) for every row of ``docs``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), simhash(F.col(text_column)).alias("fp"))


def _bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""
    def count(batches):
        total, both = 0, np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = np.unpackbits(batch.fp.to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            x = bits.astype(np.float32)
            both += (x.T @ x).astype(np.int64)
            total += len(x)
        if total:
            yield pd.DataFrame({"bit": range(BITS), "n": total, "both": list(both)})

    sums = [F.sum(F.col("both")[i]).alias(f"b{i}") for i in range(BITS)]
    rows = (prints.select("fp").mapInPandas(count, "bit int, n long, both array<long>")
            .groupBy("bit").agg(F.sum("n"), *sums).orderBy("bit").collect())  # always 64 rows
    return (rows[0][1], np.array([r[2:] for r in rows], float)) if rows else (0, np.zeros((BITS, BITS)))


def group_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of near-equal size, correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds (-1: the partition is not probed) with sum(t + 1) = distance + 1.

    ``costs[i][t]`` is the work that threshold t makes in partition i; dynamic
    programming over the partitions finds the cheapest allotment.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (paid, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                option = (paid + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if option < following.get(used + t + 1, (math.inf, [])):
                    following[used + t + 1] = option
        best = following
    return best[distance + 1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[tuple[int, int]]:
    """(number of bits, mask) of all ways to change up to ``most`` of ``bits``."""
    return [(n, _mask(x)) for n in range(most + 1) for x in combinations(bits, n)]


def _plan_partitions(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The partitions to probe and their thresholds, from counts over all fingerprints."""
    total, both = _bit_agreement(prints)
    if total < 2:
        return []
    layouts = [group_bits(total, both, parts) for parts in range(2, distance + 3)]
    values = F.array(*[F.struct(F.lit(k).alias("layout"), F.lit(i).alias("part"),
                                F.col("fp").bitwiseAND(F.lit(_mask(bits))).alias("value"))
                       for k, layout in enumerate(layouts) for i, bits in enumerate(layout)])
    pairs = F.least(F.col("n") * (F.col("n") - 1) / 2, F.col("n") * BITS)
    rows = (prints.select(F.explode(values).alias("x")).groupBy("x.layout", "x.part", "x.value")
            .agg(F.count(F.lit(1)).alias("n")).groupBy("layout", "part").agg(F.sum(pairs)).collect())
    same = {(r[0], r[1]): r[2] for r in rows}  # one row per partition of each layout
    apart = 2 * np.diag(both) / total * (1 - np.diag(both) / total)
    choices = []
    for k, layout in enumerate(layouts):
        costs = []
        for i, bits in enumerate(layout):
            # candidates at a larger threshold: those equal here, times the odds of each further difference
            odds = [apart[b] / (1 - apart[b]) for b in bits]
            more = [1.0] + [0.0] * distance
            for o in odds:
                for t in range(distance, 0, -1):
                    more[t] += more[t - 1] * o
            costs.append([same[k, i] * sum(more[:t + 1]) + total * sum(math.comb(len(bits), j) for j in range(t + 1))
                          for t in range(distance + 1)])
        choices.append((*allot_thresholds(costs, distance), layout))
    _, thresholds, layout = min(choices, key=lambda c: c[0])
    return [(bits, t) for bits, t in zip(layout, thresholds) if t >= 0]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``distance`` bits.

    ``prints`` has distinct fingerprints ``fp``, each with its node id ``rep``.
    Every returned link joins nodes that a chain of close fingerprints
    connects, and any two close fingerprints end up connected.
    """
    plan = _plan_partitions(prints, distance)
    probes = [F.struct(F.lit(i).alias("part"), F.lit(n).alias("flips"),
                       F.col("fp").bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.lit(flip)).alias("value"))
              for i, (bits, t) in enumerate(plan) for n, flip in _flips(bits, t)]
    if not probes:
        return prints.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    rows = prints.select("rep", "fp", F.explode(F.array(*probes)).alias("p")).select("rep", "fp", "p.*")
    pairs = F.col("exact") * (F.col("members") - (F.col("exact") + 1) / 2)
    buckets = (rows.groupBy("part", "value")
               .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("flips") == 0).alias("exact"))
               .where("exact > 0 and members > 1")
               .select("part", "value", (pairs > BUCKET_PAIRS).alias("large")))
    rows = materialize(rows.join(buckets, ["part", "value"]))
    small = rows.where("not large")
    x = small.where("flips = 0").select("part", "value", F.col("rep").alias("a"), F.col("fp").alias("fa"))
    y = small.select("part", "value", "flips", F.col("rep").alias("b"), F.col("fp").alias("fb"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance
    links = (x.join(y, ["part", "value"])
             .where(close & (F.col("a") != F.col("b")) & ((F.col("flips") > 0) | (F.col("a") < F.col("b"))))
             .select("a", "b"))
    # Two fingerprints are close exactly if some centre lies within half the distance
    # of one and the other half of the other: centres join large groups without any pairs.
    near, far = distance // 2, distance - distance // 2
    balls = F.array(*[F.struct(F.lit(n <= near).alias("near"), F.col("fp").bitwiseXOR(F.lit(flip)).alias("centre"))
                      for n, flip in _flips(list(range(BITS)), far)])
    around = (rows.where("large").select("rep", "fp").distinct()
              .select("rep", F.explode(balls).alias("c")).select("rep", "c.*"))
    hubs = around.groupBy("centre").agg(F.min(F.when(F.col("near"), F.col("rep"))).alias("hub"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1 and hub is not null")
    return links.union(around.join(hubs, "centre").where("rep <> hub").select("rep", "hub").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Whole texts are fingerprinted over lower-cased word shingles, repeats
    included.  Documents whose fingerprints differ in at most ``distance`` bits
    are linked; ``component_id`` is the smallest doc_id that links reach.

    Null and wordless texts have fingerprint zero and link like any other.  Repeated rows come back once
    each.  A row without a doc_id keeps its fingerprint but has no component.
    Other columns of ``docs`` are ignored.
    """
    docs = materialize(with_fingerprints(docs, id_column, text_column, shingle_words))
    prints = materialize(docs.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("rep")))
    found = connected_components(near_links(prints, distance))
    groups = (prints.join(found, prints.rep == found.node, "left")
              .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return (docs.join(groups, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without the near copies: the smallest doc_id of each group stays.

    Columns are unchanged.  Rows without a doc_id stay, as nothing tells them apart.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle_words, distance)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs[id_column] == copies["_copy"], "left_anti")
