"""Load the whole sales history from one CSV file of any size."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.functions.dates import to_pydate
from starhouse.operators import extract
from starhouse.operators.keys import max_value
from starhouse.schemas import STAGING_FIELDS
from starhouse.sources import zones
from starhouse.sources.deliveries import record_fields
from starhouse.sources.large_csv import read_records
from starhouse.sources.store import Store


def load_history_file(spark: SparkSession, tables_dir: str, path: str, day=None, warehouse_dir: str | None = None) -> DataFrame:
    """Append the valid records of the CSV files at ``path`` to staging and return them.

    Each file starts with a header line; fields map by position.  Repeated
    records all count.  Failing records go to quarantine with their number in
    the file and the first failing field.  Staged rows get ``day`` (default: today) as load
    date.  Their keys follow the order of the files and records, with gaps
    where a record failed, so nothing has to be sorted to number them.
    """
    day = to_pydate(day) if day else _dt.date.today()
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    records = read_records(spark, path).where("record_no > 1 and record <> ''")
    lines = records.select(F.lit(day).alias("load_date"), F.col("file_path").alias("file_name"), F.col("record_no").alias("line_no"),
                           F.lit(None).cast("timestamp_ntz").alias("received_at"), *record_fields(F.col("record")))
    valid, quarantine = extract.split_valid(lines, once=False)

    # one row per file; all lines may belong to one, so they must not be shuffled by it
    before = F.sum("records").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1))
    files = valid.groupBy("file_name").agg(F.max("line_no").alias("records")).select("file_name", F.coalesce(before, F.lit(0)).alias("before"))
    key = F.lit(max_value(store.base("staging_sales"), "sales_sk")) + F.col("before") + F.col("line_no")
    staged = zones.write_parquet(valid.join(F.broadcast(files), "file_name").select(key.alias("sales_sk"), "load_date", *STAGING_FIELDS),
                                 store.path(run, "staging_sales"))
    zones.write_parquet(quarantine.drop("received_at"), store.path(run, "quarantine"))
    store.commit("history", day, run)
    return staged.select("sales_sk", *STAGING_FIELDS)
