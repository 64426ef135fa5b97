"""Stream jobs over arriving extract files: staging, daily totals, de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.convert import convert
from starhouse.operators import extract
from starhouse.operators.keys import broadcast_if_small, sorted_side
from starhouse.schemas import EXTRACT_SCHEMA, STAGING_SCHEMA, TOTAL_MONEY
from starhouse.session import list_folder, path_exists
from starhouse.sources.scratch import materialize
from starhouse.streaming.ledger import Ledger

LINE_COLUMNS = extract.LINE_COLUMNS
STAGED_SCHEMA = T.StructType(
    [STAGING_SCHEMA["sales_sk"], STAGING_SCHEMA["load_date"],
     T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [f for f in STAGING_SCHEMA.fields if f.name not in ("sales_sk", "load_date")])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("field", T.StringType())])


def read_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Extract files arriving in ``source_dir`` as a stream, oldest file first."""
    return (spark.readStream.schema(EXTRACT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


DIGEST = ["digest_a", "digest_b"]
DIGEST_FIELDS = [T.StructField(c, T.LongType()) for c in DIGEST]
SEEN_SCHEMA = T.StructType([*DIGEST_FIELDS, T.StructField("load_date", T.DateType()), T.StructField("received_at", T.TimestampNTZType())])
#: Digests of repeated lines are broadcast up to this number.
FEW_REPEATS = 500_000


def _with_digest(batch: DataFrame, columns: list) -> DataFrame:
    """The lines with 128 bits that stand for the values of ``columns``."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return batch.select(*LINE_COLUMNS, F.xxhash64(*values).alias("digest_a"), F.xxhash64(F.lit(1), *values).alias("digest_b"))


def _split_repeated(lines: DataFrame, own: DataFrame, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines whose digest occurs once, the other ones)`` among the digests of the batch, ``own``, and the ``earlier`` ones.

    Only digests are shuffled to tell them, as most lines are delivered once.
    """
    both = own.select(*DIGEST, F.lit(1).alias("own")).unionByName(earlier.select(*DIGEST, F.lit(0).alias("own")))
    repeated = both.groupBy(*DIGEST).agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own")).where("n > 1 and own = 1")
    repeated = broadcast_if_small(materialize(repeated.select(*DIGEST)), FEW_REPEATS)
    return lines.join(repeated, DIGEST, "left_anti"), lines.join(repeated, DIGEST, "left_semi")


def _unseen(batch: DataFrame, ledger: Ledger, attempt: str) -> DataFrame:
    """Lines of the batch (each distinct line once) not seen in earlier batches; stores their digests for later ones.

    Only load dates present in the batch are compared, so the scan of the
    seen digests is pruned to those partitions.
    """
    lines = _with_digest(batch, LINE_COLUMNS)
    path = ledger.path("seen", attempt)
    lines.select(*SEEN_SCHEMA.names).write.mode("errorifexists").partitionBy("load_date").parquet(path)
    own = ledger.spark.read.schema(SEEN_SCHEMA).parquet(path)
    days = [r[0] for r in own.select("load_date").distinct().collect()]
    earlier = ledger.read("seen", SEEN_SCHEMA).where(F.col("load_date").isin(*days)).select(*DIGEST)
    single, repeated = _split_repeated(lines, own, earlier)
    return single.unionByName(repeated.distinct().join(sorted_side(earlier), DIGEST, "left_anti")).select(*LINE_COLUMNS)


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---- staging ------------------------------------------------------------------------

def stage_batches(root: str):
    """foreachBatch function staging each micro-batch exactly once into ``root``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        if batch_id in ledger.committed():
            return
        attempt = ledger.new_attempt(batch_id)
        first_key = ledger.read("staging_sales", STAGED_SCHEMA).agg(
            F.coalesce(F.max("sales_sk"), F.lit(0))).first()[0]
        staged, quarantine = extract.stage(_unseen(batch, ledger, attempt), first_key)
        for table, rows in (("staging_sales", staged), ("quarantine", quarantine)):
            rows.write.mode("errorifexists").option("compression", "zstd").partitionBy("load_date").parquet(ledger.path(table, attempt))
        ledger.commit(batch_id, attempt)

    return process


def stream_stage_extract(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True):
    """Start staging arriving files; progress is kept in ``checkpoint``.

    A restart resumes from the checkpoint: committed batches are skipped and
    a batch that stopped part way runs again into a fresh attempt folder.
    Returns the running query.
    """
    return _run(read_arrivals(spark, source_dir, files_per_batch), stage_batches(root), checkpoint,
                available_now)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).read("staging_sales", STAGED_SCHEMA)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).read("quarantine", QUARANTINE_SCHEMA)


# ---- per-day totals -------------------------------------------------------------------

CLOSE_AFTER_DAYS = 2
PARTIAL_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("file_name", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("sales", TOTAL_MONEY),
    T.StructField("bad_sales", T.LongType())])


def closes_at(day_col="load_date", days=CLOSE_AFTER_DAYS):
    """Midnight ending day D + ``days``: rows received before it count for D."""
    return F.to_timestamp_ntz(F.date_add(F.col(day_col), days + 1).cast("string"))


def totals_batches(root: str, close_after: int = CLOSE_AFTER_DAYS):
    """foreachBatch function: per (day, file) partial totals of lines that
    arrived before their day closed; later lines go to the late report."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        if batch_id in ledger.committed():
            return
        attempt = ledger.new_attempt(batch_id)
        new = _unseen(batch, ledger, attempt)
        on_time = F.col("received_at") < closes_at(days=close_after)
        sales, sales_ok = convert(F.col("sales"), "sales")
        counted = new.where(on_time).withColumns({"_sales": sales, "_bad": ~sales_ok | sales.isNull()})
        partial = counted.groupBy("load_date", "file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("_sales"), F.lit(0)).cast(TOTAL_MONEY).alias("sales"),
            F.count_if(F.col("_bad")).alias("bad_sales"))
        partial.write.mode("errorifexists").parquet(ledger.path("partials", attempt))
        new.where(~on_time).write.mode("errorifexists").parquet(ledger.path("late", attempt))
        ledger.commit(batch_id, attempt)

    return process


def stream_daily_totals(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start keeping per-day totals of arriving files; returns the running query."""
    return _run(read_arrivals(spark, source_dir, files_per_batch), totals_batches(root), checkpoint,
                available_now)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per load date from the committed partial totals."""
    partial = Ledger(spark, root).read("partials", PARTIAL_SCHEMA)
    return partial.groupBy("load_date").agg(
        F.sum("lines").cast("long").alias("lines"), F.countDistinct("file_name").alias("files"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL_MONEY).alias("sales"),
        F.sum("bad_sales").cast("long").alias("bad_sales"))


def closed_daily_totals(spark: SparkSession, root: str, close_after: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Totals of the days already closed: their close lies at or before the
    latest arrival seen, so no later file can change them."""
    latest = Ledger(spark, root).read("seen", SEEN_SCHEMA).agg(F.max("received_at")).first()[0]
    totals = daily_totals(spark, root)
    if latest is None:
        return totals.where(F.lit(False))
    return totals.where(closes_at(days=close_after) <= F.lit(latest).cast("timestamp_ntz"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).read("late", EXTRACT_SCHEMA)


# ---- de-duplication -------------------------------------------------------------------

CONTENT_COLUMNS = [c for c in LINE_COLUMNS if c != "received_at"]
ARRIVAL_SCHEMA = T.StructType([*DIGEST_FIELDS, T.StructField("received_at", T.TimestampNTZType())])


def recent_arrivals(ledger: Ledger, since: dt.datetime | None, attempt: str | None = None) -> DataFrame:
    """The digests received on the day of ``since`` or later; older days are not even listed.

    They are those of the committed batches, or of one ``attempt``.
    """
    spark, root = ledger.spark, f"{ledger.root}/tables/arrivals"
    names = list_folder(spark, root) if since and path_exists(spark, root) else []
    days = [name for name in names if name.startswith("received_on=") and f"received_on={since.date()}" <= name < "received_on=_"]
    if not days:
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    schema = T.StructType([*ARRIVAL_SCHEMA, T.StructField("received_on", T.DateType()), T.StructField("attempt", T.StringType())])
    rows = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{name}" for name in days])
    return rows.where(F.col("attempt").isin(*([attempt] if attempt else ledger.committed().values()))).select(*ARRIVAL_SCHEMA.names)


def dedup_batches(root: str, memory_days: int = 10):
    """foreachBatch function: keep the lines of which no copy (all columns but
    ``received_at`` equal) was received at most ``memory_days`` earlier.

    A line is known by a digest of its content.  Lines whose digest repeats, in the
    batch or the days before it, are looked up in order of receipt.  Digests are stored by day of receipt, and
    only the days since ``memory_days`` before the batch's oldest line are read.  Lines that
    arrive out of order are judged by their own time of receipt.
    """
    memory = F.expr(f"interval {int(memory_days)} days")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, root)
        if batch_id in ledger.committed():
            return
        attempt = ledger.new_attempt(batch_id)
        lines = _with_digest(batch, CONTENT_COLUMNS)
        arrivals = f"{ledger.root}/tables/arrivals"
        (lines.select(*ARRIVAL_SCHEMA.names).withColumns({"received_on": F.to_date("received_at"), "attempt": F.lit(attempt)})
         .write.mode("append").partitionBy("received_on", "attempt").parquet(arrivals))
        oldest = lines.agg(F.min("received_at")).first()[0]
        since = oldest and oldest - dt.timedelta(days=memory_days)
        earlier = recent_arrivals(ledger, since)
        single, repeated = _split_repeated(lines, recent_arrivals(ledger, oldest, attempt), earlier)
        before = F.lag("received_at").over(Window.partitionBy(*DIGEST).orderBy("received_at"))
        lines_once = repeated.withColumn("_before", before).where(
            F.col("_before").isNull() | (F.col("_before") < F.col("received_at") - memory))
        earlier = earlier.select(*[F.col(c).alias("_" + c) for c in ARRIVAL_SCHEMA.names])
        copy = ((F.col("digest_a") == F.col("_digest_a")) & (F.col("digest_b") == F.col("_digest_b"))
                & (F.col("_received_at") <= F.col("received_at")) & (F.col("_received_at") >= F.col("received_at") - memory))
        kept = single.select(*LINE_COLUMNS).unionByName(lines_once.join(sorted_side(earlier), copy, "left_anti").select(*LINE_COLUMNS))
        kept.write.mode("errorifexists").option("compression", "zstd").parquet(ledger.path("kept", attempt))
        ledger.commit(batch_id, attempt)

    return process


def deduplicated_rows(spark: SparkSession, root: str) -> DataFrame:
    """The lines kept so far."""
    return Ledger(spark, root).read("kept", EXTRACT_SCHEMA)


def stream_dedup_extract(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                         files_per_batch: int = 1, memory_days: int = 10, available_now: bool = True):
    """Start de-duplicating arriving files; ``deduplicated_rows`` reads the result."""
    return _run(read_arrivals(spark, source_dir, files_per_batch), dedup_batches(root, memory_days), checkpoint, available_now)
