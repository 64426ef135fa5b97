"""Stored layout: rows of one key together, sorted files, zstd compression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key holding more than this share of one write task's fair load is split
# over several tasks (salted); its rows stay together in a few files.
HOT_KEY_FACTOR = 1.0

# Every task writes a file per partition value, so tasks with few rows would
# leave very many small files; one with this many still sorts them in memory.
MIN_ROWS_PER_TASK = 500_000


def distribute(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-distribute rows by ``key`` with hot keys salted.

    Keys holding more rows than an even share of one partition are listed
    (at most ``partitions`` of them can exceed that share, so the list has a
    proven bound and is broadcast) and spread over just enough partitions;
    all other keys keep every row in one partition.
    """
    spark = df.sparkSession
    total = df.count()
    n = partitions or max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // MIN_ROWS_PER_TASK)))
    share = max(1, int(total / n * HOT_KEY_FACTOR))
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share)
           .select(F.col(key).alias("_hot_key"), F.ceil(F.col("_rows") / share).cast("int").alias("_spread")))
    salted = df.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot_key")), "left").drop("_hot_key")
    salt = F.when(F.col("_spread").isNotNull(),
                  F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_spread"))).otherwise(0)
    return salted.withColumn("_salt", salt).repartition(n, key, "_salt").drop("_salt", "_spread")


def write_distributed(df: DataFrame, path: str, dist_key: str, sort_key: str,
                      partition_by: str | None = None) -> None:
    """Write ``df`` distributed by ``dist_key``, each file sorted by ``sort_key``,
    zstd-compressed, optionally in one folder per ``partition_by`` value."""
    out = distribute(df, dist_key)
    order = [partition_by, sort_key] if partition_by else [sort_key]
    writer = out.sortWithinPartitions(*order).write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
