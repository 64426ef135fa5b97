"""Near-duplicate vectors by searches on robust-pruned neighbour graphs.

Vectors are dealt to the shards of their nearest centres, more than one each.
Every shard links its vectors into a flat graph: a neighbour is kept only if no
kept one is much closer to it.  The lists that a vector got in different shards
are united.  A search starts at a shard's medoid, walks towards the query and,
once inside the wanted similarity, spreads over everything near it.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.sources.scratch import materialize


def _unit(vectors) -> np.ndarray:
    x = np.array(list(vectors), float)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very small and large values apart from zero and infinity
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray, slack: float = 1.1, degree: int = 24) -> list[np.ndarray]:
    """Neighbour lists of unit vectors, with every link in both directions.

    Each vector chooses up to ``degree`` neighbours, nearest first, skipping
    those that a chosen one is ``slack`` times closer to.
    """
    apart = np.maximum(2 - 2 * (x @ x.T), 0)  # squared distances
    lists: list[set[int]] = [set() for _ in x]
    for i, distance in enumerate(apart):
        order = np.argsort(distance, kind="stable")
        order, chosen = order[order != i], 0
        while len(order) and chosen < degree:
            nearest = int(order[0])
            lists[i].add(nearest)
            lists[nearest].add(i)
            order, chosen = order[1:], chosen + 1
            order = order[slack ** 2 * apart[nearest, order] > distance[order]]
    return [np.array(sorted(n), np.int64) for n in lists]


def search(query: np.ndarray, x: np.ndarray, graph: list[np.ndarray], start: int, least: float,
           beam: int = 12, margin: float = 0.1) -> np.ndarray:
    """Positions of the vectors whose cosine with ``query`` is at least ``least``.

    A best-first walk keeps the ``beam`` best vectors seen.  From all that come
    within ``margin`` of the wanted cosine the search then spreads on, as far as
    neighbours lie within that margin.
    """
    seen = np.zeros(len(x), bool)
    seen[start] = True
    first = float(x[start] @ query)
    ahead, best, near = [(-first, start)], [first], [start] if first >= least - margin else []
    while ahead:
        cosine, at = heapq.heappop(ahead)
        if -cosine < best[0] and len(best) >= beam and -cosine < least - margin:
            break
        new = graph[at][~seen[graph[at]]]
        if not len(new):
            continue
        seen[new] = True
        for cosine, node in zip((x[new] @ query).tolist(), new.tolist()):
            if cosine >= least - margin:
                near.append(node)
            elif len(best) >= beam and cosine <= best[0]:
                continue
            heapq.heappush(ahead, (-cosine, node))
            (heapq.heappushpop if len(best) >= beam else heapq.heappush)(best, cosine)
    near = np.array(near, np.int64)
    return near[x[near] @ query >= least]


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows.rep.to_numpy()
    return pd.DataFrame({"rep": ids, "near": [ids[n] for n in pruned_neighbours(_unit(rows.vector))]})


def _search_all(least: float):
    """Search one shard's graph for its queries; count links and keep the ones that connect."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        index, queries = rows[rows.near.notna()], rows[rows.near.isna()]
        if index.empty or queries.empty:
            return pd.DataFrame({"rep": [], "links": [], "other": []})
        ids, copies, x = index.rep.to_numpy(), index.copies.to_numpy(), _unit(index.vector)
        place = {v: i for i, v in enumerate(ids.tolist())}
        graph = [np.array([place[n] for n in near if n in place], np.int64) for near in index.near]
        start = int(np.argmax(x @ x.mean(axis=0)))
        parent: dict[int, int] = {}

        def root(v):
            while parent.setdefault(v, v) != v:
                parent[v] = v = parent[parent[v]]
            return v

        out = []
        for rep, query in zip(queries.rep.tolist(), _unit(queries.vector)):
            found = search(query, x, graph, start, least)
            found = found[ids[found] != rep]
            out.append((rep, int(copies[found].sum()), None))
            for other in ids[found].tolist():
                a, b = root(rep), root(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    out.append((rep, 0, other))
        return pd.DataFrame(out, columns=["rep", "links", "other"]).astype({"other": "Int64"})

    return run


def _centres(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means on a sample."""
    centres = sample[:count]
    for _ in range(rounds):
        owner = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def _link(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float, shard_rows: int) -> DataFrame:
    """(rep, links, other): link counts to sum by rep, and links that connect all linked vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)  # at most max_centres rows

    def deal(batches):
        for batch in batches:
            if len(batch):
                nearest = np.argsort(-(_unit(batch.vector) @ shared.value.T), axis=1, kind="stable")[:, :overlap]
                yield batch.assign(shards=list(nearest.astype(np.int32)))

    dealt = materialize(vectors.mapInPandas(deal, "rep long, copies long, vector array<double>, shards array<int>"))
    index = dealt.select("rep", "copies", "vector", F.explode("shards").alias("shard"))
    # a crowded shard is cut into blocks of vectors and its queries into as many groups; each group meets each block
    blocks = index.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("blocks"))
    index = index.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    lists = materialize(index.select("shard", "block", "rep", "vector").groupBy("shard", "block")
                        .applyInPandas(_build, "rep long, near array<long>"))
    united = lists.groupBy("rep").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    index = index.join(united, "rep").select("shard", "block", F.explode(every).alias("group"), "rep", "copies", "vector", "near")
    queries = (dealt.select("rep", "copies", "vector", F.col("shards")[0].alias("shard")).join(blocks, "shard")
               .select("shard", F.explode(every).alias("block"), F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("group"),
                       "rep", "copies", "vector", F.lit(None).cast("array<long>").alias("near")))
    return materialize(index.union(queries).groupBy("shard", "block", "group")
                       .applyInPandas(_search_all(least), "rep long, links long, other long"))


def audit_recall(vectors: DataFrame, found: DataFrame, least: float, queries: int = 200) -> float:
    """Share of the true links of up to ``queries`` vectors that ``found(rep, links)`` has, by brute force over all vectors."""
    asked = vectors.orderBy(F.xxhash64("rep")).limit(queries).select("rep", "vector").toPandas()
    ids, x = asked.rep.to_numpy(), _unit(asked.vector)

    def compare(batches):
        for batch in batches:
            if len(batch):
                near = (_unit(batch.vector) @ x.T >= least) & (batch.rep.to_numpy()[:, None] != ids)
                yield pd.DataFrame({"rep": ids, "links": (near * batch.copies.to_numpy()[:, None]).sum(axis=0)})

    true = vectors.mapInPandas(compare, "rep long, links long").groupBy("rep").agg(F.sum("links").alias("true_links"))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    row = true.join(counts, "rep").agg(F.sum(F.least("links", "true_links")), F.sum("true_links")).first()
    return row[0] / row[1] if row[1] else 1.0


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, overlap: int = 3, shard_rows: int = 1000,
                           sample_rows: int = 10_000, max_centres: int = 2_000, least_recall: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``least``.  ``component_id`` is the smallest vec_id reachable by links, and
    ``kept`` marks it.  Centres are learned from ``sample_rows`` vectors; all
    vectors are indexed and searched.  Recall is measured by brute force, and
    while it is below ``least_recall`` the search is repeated with twice the
    overlap, at most until every vector is in every shard.

    A vector that is null, empty, zero or has a null or non-finite component
    links with nothing, nor does one of another length than most.  Equal vectors are
    searched once.  Rows without a vec_id link with nothing and have no component;
    other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.expr("coalesce(forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                    " and exists(vector, x -> x <> 0), false)")
    rows = materialize(rows.withColumn("usable", usable))
    width = rows.where("usable").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.col("vec_id").isNotNull().alias("kept"))
    if width is None:
        return alone
    good = F.col("usable") & (F.size("vector") == width[0])
    distinct = materialize(rows.where(good & F.col("vec_id").isNotNull()).groupBy("vector")
                           .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")).select("rep", "copies", "vector"))
    total = distinct.count()
    if not total:
        return alone
    sample = _unit(distinct.orderBy(F.xxhash64("rep")).limit(sample_rows).toPandas().vector)
    centres = _centres(sample, min(max_centres, len(sample), math.ceil(total / shard_rows)))
    while True:
        found = _link(distinct, centres, overlap, least, shard_rows * overlap)
        if overlap >= len(centres) or audit_recall(distinct, found, least) >= least_recall:
            break
        overlap *= 2
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, "rep", "left").join(groups, distinct.rep == groups.node, "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    linked = rows.where(good & F.col("vec_id").isNotNull()).join(known, "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = rows.where(~good | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long"), "vec_id", F.col("vec_id").isNotNull())
    return linked.union(rest)
