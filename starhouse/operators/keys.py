"""Surrogate keys and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.scratch import materialize

# A dimension side is broadcast only when a count proves it is this small.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the rows; otherwise leave the
    join to the planner (sort-merge with adaptive skew handling)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def sorted_side(df: DataFrame) -> DataFrame:
    """Have a join sort ``df`` instead of broadcasting it.

    For tables that grow with the loaded lines.  The planner judges a stored table by the size
    of its files, and repetitive rows take up to a hundred times that in the driver's memory.
    """
    return df.hint("merge")


def _range_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def assign_keys(df: DataFrame, order_by: list, key: str, offset=0) -> DataFrame:
    """Number rows 1..n in ``order_by`` order and add ``offset``.

    The result is repeatable and gap-free whatever the input partitioning:
    rows are range-partitioned on the order, sorted within each partition,
    numbered, and written once to the checkpoint folder with their partition
    and sequence numbers (range bounds are sampled, so the numbering is fixed
    by that write).  Each partition's row count (one row per
    partition, collected) gives the offset of its first row; no step moves
    table rows into one task or to the driver.  ``order_by`` must order the rows totally; ascending,
    NULLs first, text in code point order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return number_rows(store_in_order(range_partitioned(df, *order), order), key, offset)


def range_partitioned(df: DataFrame, *order) -> DataFrame:
    """``df`` dealt to the session's number of shuffle partitions by ranges of ``order``."""
    return df.repartitionByRange(_range_partitions(df), *order)


def store_in_order(ranged: DataFrame, order: list) -> DataFrame:
    """Sort each range of rows and store them with their places, for ``number_rows``."""
    return materialize(ranged.sortWithinPartitions(*order)
                       .withColumn("_part", F.spark_partition_id())
                       .withColumn("_seq", F.monotonically_increasing_id()))


def number_rows(ranged: DataFrame, key: str, offset=0) -> DataFrame:
    """Number the rows of ``store_in_order``, of which each range may have lost its last ones.

    ``_part`` orders the ranges, and ``_seq`` counts the rows of each without gaps.
    """
    # one row per partition: the prefix sums are computed on the driver
    counts = sorted((r["_part"], r["_rows"], r["_first_seq"], r["_last_seq"]) for r in
                    ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first_seq"),
                                                F.max("_seq").alias("_last_seq")).collect())
    offsets, before = [], int(offset)
    for part, rows, first_seq, last_seq in counts:
        if last_seq - first_seq + 1 != rows:
            raise ValueError(f"the rows of {part} are not counted without gaps")
        offsets.append((part, before, first_seq))
        before += rows
    sizes = ranged.sparkSession.createDataFrame(offsets, f"_part {ranged.schema['_part'].dataType.simpleString()}, _base long, _first_seq long")
    keyed = ranged.join(F.broadcast(sizes), "_part")
    value = F.col("_base") + (F.col("_seq") - F.col("_first_seq")) + 1
    return keyed.withColumn(key, value.cast("long")).drop("_part", "_seq", "_first_seq", "_base")


def max_value(df: DataFrame, column: str) -> int:
    """The largest value of ``column`` (0 when empty): one aggregate row."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long")).first()[0])

