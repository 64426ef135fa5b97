"""Mix document sources to target weights with DataFrame operations only.

Sources get a share of the mix by weight, but no more than a set number of
passes over their own text.  The mix is made of blocks of equally many words.
Sainte-Laguë apportionment grants them to the highest quotients
target / (2 n - 1) until the mix is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_passes: float) -> DataFrame:
    """(source, source_size, target) for the words ``size`` of each ``source``.

    Weights are dealt out in turn to the sources in code point order, null
    last.  The mix has ``total_share`` times all words.  A target stops at
    ``most_passes`` times its source, and what is left over goes to the others
    by weight until none is above.  That end state gives every open source the
    same words per weight, so it follows from sums over the sources ordered by
    how soon they fill up.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = (sources.withColumn("weight", weight)
               .withColumn("cap", F.lit(float(most_passes)) * F.col("source_size")))
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    filled = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.lit(float(total_share)) * F.sum("source_size").over(everything) - filled) / open_weight
    levels = sources.withColumn("level", level)
    # the first source in this order that its level does not fill sets the level of all that follow
    first_open = F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), ignorenulls=True).over(
        soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(first_open * F.col("weight"), F.col("cap"))).alias("target"))


def block_quotas(shards: DataFrame, block_words: int) -> DataFrame:
    """``shards`` with ``blocks``: the whole mix in blocks, granted to the highest quotients of ``target``.

    Rounding each target by itself grants all quotients of half a block or more.
    What the sum of these lacks, or has too much, is a few quotients per shard
    just below or above that mark; only these are ranked.  The table has one
    row per some million words, so one task ranks them all.
    """
    alone = F.floor(F.col("target") / block_words + 0.5)
    everything = Window.partitionBy(F.lit(0))
    missing = F.round(F.sum("target").over(everything) / block_words) - F.sum(alone).over(everything)
    rounded = shards.withColumn("alone", alone).withColumn("missing", missing.cast("long"))
    most = F.ceil(F.try_divide(F.col("target") * (F.abs("missing") + F.count(F.lit(1)).over(everything)), F.sum("target").over(everything))) + 1
    n = F.when(F.col("missing") > 0, F.col("alone") + F.col("i")).otherwise(F.col("alone") + 1 - F.col("i"))
    near = (rounded.withColumn("most", F.coalesce(most, F.lit(0))).where("missing <> 0 and most > 0 and target > 0")
            .withColumn("i", F.explode(F.sequence(F.lit(1), F.col("most")))).withColumn("n", n).where("n > 0")
            .withColumn("quotient", F.col("target") / (2 * F.col("n") - 1)))
    best = Window.orderBy(F.desc("quotient"), "source", "shard", "n")
    changed = (near.withColumn("place", F.row_number().over(best)).withColumn("all", F.count(F.lit(1)).over(everything))
               .where("place <= missing or place > all + missing")
               .groupBy("source", "shard").agg(F.sum(F.signum("missing")).cast("long").alias("change")))
    s, c = rounded.alias("s"), changed.alias("c")
    return (s.join(c, F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.shard") == F.col("c.shard")), "left")
            .select(*[f"s.{name}" for name in shards.columns], (F.col("alone") + F.coalesce("change", F.lit(0))).alias("blocks")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                most_passes: int = 2, block_words: int = 16, shard_words: int = 4_000_000, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` counts the words the mix takes of a document, repeats included; it
    is at most ``most_passes`` times ``size``.  Each source is cut by a hash of
    doc_id into shards of about ``shard_words`` words, so that no window holds a
    whole large source.  All shards compete for the blocks of the mix.  Inside a shard, documents stand in an order drawn from
    ``seed``, and their words form blocks.  The shard's quota is spent on full
    passes and then on its first blocks, so at most one document per shard is
    taken in part.

    Null texts have size 0 and null sources are a source of their own.  Rows
    that repeat a doc_id are mixed like any others.  The same rows give the
    same mix whatever their order.
    """
    sizes = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                    F.xxhash64("text").alias("text_hash")))
    sources = source_targets(sizes, weights, total_share, most_passes)
    # zero-word documents count as one word here, which bounds the rows of a shard too
    shards = sizes.groupBy("source").agg(F.ceil(F.sum(F.greatest("size", F.lit(1))) / shard_words).alias("shards"))
    facts = sources.alias("t").join(shards.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "shards")
    rows = (sizes.alias("d").join(facts.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", "source_size", "target", "shards")
            .withColumn("shard", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.col("shards"))))
    # a shard's part of its source's target
    parts = (rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
             .withColumn("target", F.coalesce(F.try_divide(F.col("target") * F.col("shard_size"), F.col("source_size")), F.lit(0.0))))
    quotas = block_quotas(parts, block_words).select("source", "shard", "shard_size", F.least(
        F.col("blocks") * block_words, most_passes * F.col("shard_size")).alias("quota"))
    r, q = rows.alias("r"), quotas.alias("q")
    rows = r.join(q, F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.shard") == F.col("q.shard"))).select("r.*", "shard_size", "quota")
    drawn = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "text_hash", "size")
    before = F.coalesce(F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("before", before)
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - passes * F.col("shard_size") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return rows.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as ``mix_sources`` takes it.

    A document is written whole: the one that a shard takes in part counts as
    taken if the mix has at least half of it.  Columns are unchanged.
    Wordless documents are left out.
    """
    mix = mix_sources(docs, **options).where("doc_id is not null and size > 0")
    times = F.floor(F.max("taken") / F.max("size") + 0.5).cast("int")
    copies = mix.groupBy("doc_id").agg(times.alias("_times")).where("_times > 0").withColumnRenamed("doc_id", "_id")
    return (docs.join(copies, docs["doc_id"] == copies["_id"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns]))
