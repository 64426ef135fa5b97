"""Checks and conversions on delivered extract lines (all fields as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.convert import checked_columns, field_ok, first_failing_field, first_failing_flag
from starhouse.sources.scratch import materialize
from starhouse.functions.dates import parse_ymd
from starhouse.functions.text import blank_tokens
from starhouse.operators.keys import number_rows, range_partitioned, store_in_order
from starhouse.schemas import EXTRACT_FIELDS, EXTRACT_SCHEMA, STAGING_FIELDS

LINE_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]


def delivered_once(extract: DataFrame) -> DataFrame:
    """Rows repeated in full (a file delivered twice) count once."""
    return extract.select(*LINE_COLUMNS).distinct()


def with_failing_field(extract: DataFrame, *keep: str) -> DataFrame:
    """Lines with their 18 converted columns and ``field``, the first field
    that fails (NULL for a valid line); conversion runs once per field."""
    meta = ["load_date", "file_name", "line_no", "received_at", *keep]
    converted = extract.select(*meta, *checked_columns())
    flags = ["_ok_" + f for f in EXTRACT_FIELDS]
    return converted.withColumn("field", first_failing_flag()).drop(*flags)


def validate(extract: DataFrame) -> DataFrame:
    """Each distinct line that fails conversion, with its first failing field.

    Only failing lines are shuffled to find the repeated ones.
    """
    failing = extract.select(*LINE_COLUMNS).where(first_failing_field().isNotNull())
    return with_failing_field(failing.distinct()).select("load_date", "file_name", "line_no", "field")


def split_valid(extract: DataFrame, once: bool = True):
    """``(valid lines converted to staging types, quarantined lines)``.

    Lines are made distinct (``once``), converted and checked in one pass,
    which is written once to the checkpoint folder so the two outputs do
    not repeat the work.
    """
    checked = with_failing_field(delivered_once(extract) if once else extract)
    checked = materialize(checked)
    valid = checked.where(F.col("field").isNull()).select(
        "load_date", "file_name", "line_no", "received_at", *STAGING_FIELDS)
    quarantine = checked.where(F.col("field").isNotNull()).select(
        "load_date", "file_name", "line_no", "received_at", "field")
    return valid, quarantine


STAGING_KEY_ORDER = ["load_date", "file_name", "line_no", "received_at"] + STAGING_FIELDS


def stage(extract: DataFrame, first_key: int, once: bool = True) -> tuple[DataFrame, DataFrame]:
    """Staged rows with new ``sales_sk`` after ``first_key``, and the quarantine.

    Keys follow (load day, file, line, arrival) order, so the same lines get
    the same keys on every run; copies of a line inside a file keep their own
    line numbers and keys.  Rows repeated in full count once, or each with ``once=False``.

    Lines are shuffled and written once.  Ranges of (day, file, line) hold all
    repeats of a line, which are dropped there; failing lines come last in
    their range, so the keys of the valid ones have no gaps.
    """
    ranged = range_partitioned(extract.select(*LINE_COLUMNS), "load_date", "file_name", "line_no")
    checked = with_failing_field(ranged.distinct() if once else ranged)
    return _staged_and_quarantined(store_in_order(checked, [F.col("field").isNotNull(), *STAGING_KEY_ORDER]), first_key)


def stage_in_order(landed: DataFrame, first_key: int) -> tuple[DataFrame, DataFrame]:
    """The same as ``stage`` for lines landed in order (``zones.read_in_order``), without a shuffle.

    A task reads whole landed files from their first line to their last, so
    the valid lines of a file are counted as they come.
    """
    checked = with_failing_field(landed.where(~F.col("repeated")), "landed_file")
    place = F.when(F.col("field").isNull(), F.monotonically_increasing_id())
    return _staged_and_quarantined(materialize(checked.withColumnRenamed("landed_file", "_part").withColumn("_seq", place)), first_key)


def _staged_and_quarantined(checked: DataFrame, first_key: int) -> tuple[DataFrame, DataFrame]:
    keyed = number_rows(checked.where(F.col("field").isNull()), "sales_sk", first_key)
    quarantine = checked.where(F.col("field").isNotNull()).select("load_date", "file_name", "line_no", "received_at", "field")
    return keyed.select("sales_sk", "load_date", "file_name", "line_no", *STAGING_FIELDS), quarantine


def profile(extract: DataFrame) -> DataFrame:
    """Per load date and field: rows, NULLs, empty texts and invalid values.

    One aggregation pass computes all 18 x 3 counts; the result is then
    turned into one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in EXTRACT_FIELDS:
        c = F.col(f)
        aggs += [F.count_if(c.isNull()).alias(f"{f}__nulls"),
                 F.count_if(c == "").alias(f"{f}__empties"),
                 F.count_if(c.isNotNull() & ~field_ok(f)).alias(f"{f}__invalid")]
    counts = extract.groupBy("load_date").agg(*aggs)
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__nulls").cast("long").alias("nulls"),
                 F.col(f"{f}__empties").cast("long").alias("empties"),
                 F.col(f"{f}__invalid").cast("long").alias("invalid"))
        for f in EXTRACT_FIELDS]))
    out = counts.select("load_date", F.col("rows").cast("long").alias("rows"), per_field.alias("_f"))
    return out.select("load_date", "_f.field", "rows", "_f.nulls", "_f.empties", "_f.invalid")


def dedupe(extract: DataFrame) -> DataFrame:
    """One row per distinct line with the number of times it was delivered.

    Nearly all lines differ, so counting them before the shuffle would only hold
    each task's whole input in memory.
    """
    return extract.repartition("load_date", "file_name", "line_no").groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def late_files(extract: DataFrame) -> DataFrame:
    per_file = extract.groupBy("file_name").agg(
        F.min("load_date").alias("load_date"), F.min("received_at").alias("received_at"),
        F.countDistinct("line_no").alias("lines"))
    late = F.datediff(F.to_date("received_at"), F.col("load_date"))
    return (per_file.withColumn("days_late", late.cast("int")).where(F.col("days_late") >= 1)
            .select("file_name", "load_date", "received_at", "days_late", "lines"))


def copied_lines(extract: DataFrame) -> DataFrame:
    """Groups of lines of one file with equal text in all 18 fields, told by digests of 128 bits."""
    texts = [c for f in EXTRACT_FIELDS for c in (F.col(f), F.col(f).isNull())]
    return (extract.groupBy("file_name", F.xxhash64(*texts).alias("_a"), F.xxhash64(F.lit(1), *texts).alias("_b"))
            .agg(F.min("line_no").alias("first_line"), F.countDistinct("line_no").alias("copies"))
            .where(F.col("copies") >= 2).select("file_name", "first_line", "copies"))


def normalize_missing(extract: DataFrame, tokens=("NULL", "N/A")) -> DataFrame:
    return extract.select("load_date", "file_name", "line_no",
                          *[blank_tokens(F.col(f), tokens).alias(f) for f in EXTRACT_FIELDS])


TRANSFORMED_TEXT = [f for f in EXTRACT_FIELDS if f not in ("orderdate", "shipdate")]


def transform(extract: DataFrame):
    """``(transformed lines, quarantined lines)``: dates parsed, msrp renamed.

    The order date must parse; the ship date must parse or be empty / NULL.
    """
    order = parse_ymd(F.col("orderdate"))
    ship = parse_ymd(F.col("shipdate"))
    ship_missing = F.col("shipdate").isNull() | (F.col("shipdate") == "")
    failing = (F.when(order.isNull(), F.lit("orderdate"))
               .when(~ship_missing & ship.isNull(), F.lit("shipdate")))
    checked = extract.withColumn("field", failing)
    rows = checked.where(F.col("field").isNull()).select(
        "load_date", "file_name", "line_no", order.alias("order_date"),
        F.when(~ship_missing, ship).alias("ship_date"),
        *[F.col(f).alias("suggested_retail_price" if f == "msrp" else f) for f in TRANSFORMED_TEXT])
    quarantine = checked.where(F.col("field").isNotNull()).select("load_date", "file_name", "line_no", "field")
    return rows, quarantine
