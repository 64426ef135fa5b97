"""CSV files of any size with quoted line breaks, read by many tasks.

A line break ends a record only outside quotes, and whether a place lies inside
quotes depends on all quotes before it.  Spark cuts a file into blocks at line
breaks of either kind.  The number of quotes in each block therefore comes
first: it says for every block whether it starts inside a quoted value.  Within
a block, a running count of quotes then finds the record borders.  Lines that
hold a whole record stay as they are; only the others are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.sources.scratch import materialize


class OpenQuote(ValueError):
    """A file ends inside a quoted value, so its records cannot be told apart."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, record_no, record) for every record of the CSV files at ``path``.

    Records keep their quotes and inner line breaks (LF); a CR before the last
    line break is dropped.  They are numbered from 1 per file, empty lines
    included, which are records without text.  The file is read in blocks of
    ``spark.sql.files.maxPartitionBytes``, and no task holds more than a block.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("seq")))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("file_path").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)

    # one row per block
    blocks = lines.groupBy("file_path", "block").agg(F.sum(quotes).alias("quotes"))
    blocks = materialize(blocks.withColumn("before", F.coalesce(F.sum("quotes").over(earlier), F.lit(0))))
    left_open = blocks.groupBy("file_path").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1").select("file_path").first()
    if left_open:
        raise OpenQuote(f"{left_open.file_path} ends inside a quoted value")

    in_block = Window.partitionBy("file_path", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (lines.withColumn("quotes", quotes).join(blocks.select("file_path", "block", "before"), ["file_path", "block"])
               .withColumn("after", F.col("before") + F.sum("quotes").over(in_block)))
    starts, ends = (F.col("after") - F.col("quotes")) % 2 == 0, F.col("after") % 2 == 0
    placed = materialize(counted.select("file_path", "block", "seq", "value", (starts & ends).alias("whole"),
                                        F.sum(starts.cast("long")).over(in_block).alias("nth")))
    # a block's first lines may belong to the last record that started before it
    records = placed.groupBy("file_path", "block").agg(F.max("nth").alias("n"))
    first = records.select("file_path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = placed.join(F.broadcast(first), ["file_path", "block"]).withColumn("record_no", F.col("first") + F.col("nth"))

    parts = F.sort_array(F.collect_list(F.struct("block", "seq", "value")))
    joined = (placed.where("not whole").groupBy("file_path", "record_no").agg(parts.alias("parts"))
              .select("file_path", "record_no", F.array_join("parts.value", "\n").alias("record")))
    single = placed.where("whole").select("file_path", "record_no", F.col("value").alias("record"))
    return single.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
