"""Extract zones: raw CSV per load date, transformed files, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schemas import EXTRACT_FIELDS

# CSV options that keep every value byte for byte: no trimming, quotes
# doubled, '' written quoted (read back as '') and NULL written bare
# (read back as NULL); a value such as \N or NA stays text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "multiLine": "true",
    "compression": "gzip",
}
# On read, an unquoted empty field is NULL and a quoted "" is ''.  Spark
# compares every parsed value with ``nullValue``, so that option must be a
# text that never occurs (NUL); the parser still maps bare empties to NULL.
READ_OPTIONS = dict(CSV_OPTIONS, emptyValue="", nullValue="\u0000")

# Values may hold line breaks, so a file is read by one task: this bounds its size.
MAX_LINES_PER_FILE = 500_000

RAW_COLUMNS = ["file_name", "line_no", "received_at"] + EXTRACT_FIELDS
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
                          + [T.StructField("load_date", T.DateType())])
# Landed in order, a line also says whether it repeats the one before it.
ORDERED_SCHEMA = T.StructType([*RAW_SCHEMA.fields[:-1], T.StructField("repeated", T.BooleanType()), RAW_SCHEMA.fields[-1]])


def cluster_by(df: DataFrame, partition_by: str) -> DataFrame:
    """Range-partition on (partition value, row hash) before a partitioned
    write: each task holds a few whole partition values, so a write makes
    about one file per value instead of one per (task, value), while a very
    large value is still split over several tasks."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(partition_by), F.xxhash64(*[F.col(c) for c in df.columns]))


def write_raw(extract: DataFrame, path: str, day=None) -> None:
    """Write extract lines as CSV with a header, one folder per load date.

    Line metadata travels as text (``received_at`` with microseconds) so the
    read-back is exact.  With ``day``, all lines go to the folder of that load
    date, each from where it is read.
    """
    rows = _as_text(extract)
    if day:
        path, writer = f"{path}/load_date={day}", rows.drop("load_date").write
    else:
        writer = cluster_by(rows, "load_date").write.partitionBy("load_date")
    _write_csv(writer, path)


def _as_text(extract: DataFrame, *more: str) -> DataFrame:
    return extract.select(
        "file_name", F.col("line_no").cast("string").alias("line_no"),
        F.col("received_at").cast("string").alias("received_at"), *EXTRACT_FIELDS, *more, "load_date")


def _write_csv(writer, path: str) -> None:
    writer.mode("errorifexists").option("maxRecordsPerFile", MAX_LINES_PER_FILE).options(**CSV_OPTIONS).csv(path)


def write_in_order(extract: DataFrame, path: str) -> None:
    """Write extract lines as ``write_raw`` does, in the order of day, file and line.

    Ranges of these hold all repeats of a line, so that each line is marked as
    ``repeated`` or not on its way.  What follows a landing then needs no shuffle
    to tell repeats or to number lines.
    """
    order = ["load_date", "file_name", "line_no", "received_at", *EXTRACT_FIELDS]
    parts = int(extract.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = extract.select(*order).repartitionByRange(parts, "load_date", "file_name", "line_no")
    nth = F.row_number().over(Window.partitionBy(*order).orderBy("line_no"))
    marked = ranged.withColumn("repeated", nth > 1).sortWithinPartitions(*order)
    _write_csv(_as_text(marked, "repeated").write.partitionBy("load_date"), path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read landed lines back with every field as text."""
    return _read_csv(spark, path, RAW_SCHEMA)


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of ``write_in_order`` back, with ``repeated`` and the path of their landed file."""
    return _read_csv(spark, path, ORDERED_SCHEMA, "repeated", F.col("_metadata.file_path").alias("landed_file"))


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, *more) -> DataFrame:
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "load_date",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"), *EXTRACT_FIELDS, *more)


def write_parquet(df: DataFrame, path: str, partition_by=None, clustered: bool = False) -> DataFrame:
    """Write ``df`` as zstd Parquet and return the written table read back.

    Reading back cuts the lineage (later steps start from stored files, not
    from a replay of the whole plan) and works for empty outputs because the
    schema is given.  Rows that come ``clustered`` by ``partition_by`` are not
    shuffled for it again.
    """
    out = cluster_by(df, partition_by) if partition_by and not clustered else df
    writer = out.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
