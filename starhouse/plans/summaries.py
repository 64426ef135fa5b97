"""A sales summary that stays up to date by summing only what new loads brought.

Each refresh sums the facts of the days loaded since the last one and stores the
sums by load date.  The summary adds up all stored sums and looks up countries
and statuses last, so it always shows the names the dimensions hold now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.operators import reports
from starhouse.operators.keys import sorted_side
from starhouse.plans import loads
from starhouse.plans.deliveries import LoadedTables
from starhouse.schemas import TOTAL_MONEY
from starhouse.sources import zones
from starhouse.sources.store import Store

SUMS_ZONE, START_ZONE = "sales_sums", "sales_sums_at_start"
#: The marker day of the facts that the warehouse held before its first load.
START = dt.date(1900, 1, 1)
SUMS_SCHEMA = T.StructType([
    T.StructField("order_month", T.IntegerType()), T.StructField("customer_fk", T.LongType()),
    T.StructField("status_fk", T.LongType()), T.StructField("sales", TOTAL_MONEY),
    T.StructField("quantity", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("load_date", T.DateType())])


def _sums_at_start(store: Store) -> DataFrame:
    """Sums of the facts held before the first load, by their lines' load date; computed once."""
    if START not in store.committed(START_ZONE):
        days = store.base("staging_sales").select("sales_sk", "load_date")
        run = store.new_run()
        zones.write_parquet(reports.sums_by_key(store.base("fact_sales").join(sorted_side(days), "sales_sk", "left"), "load_date")
                            .select(*SUMS_SCHEMA.names), store.path(run, "sales_sums"))
        store.commit(START_ZONE, START, run)
    run, _ = store.committed(START_ZONE)[START]
    return store.spark.read.schema(SUMS_SCHEMA).parquet(store.path(run, "sales_sums"))


def add_new_sums(store: Store) -> list[dt.date]:
    """Sum the facts of the days loaded, or loaded again, since the last call; return these days.

    A compaction of the loads moves every day, so the next call sums all days and
    leaves their sums in one piece as well.
    """
    loaded = {day: run for day, (run, _) in store.committed(loads.ZONE).items()}
    summed = {day: info["load"] for day, (_, info) in store.committed(SUMS_ZONE).items()}
    new = {day: run for day, run in loaded.items() if summed.get(day) != run}
    if new:
        run = store.new_run()
        facts = store.read_days(loads.ZONE, "fact_sales", new, loads._fact_schema_with_day())
        zones.write_parquet(reports.sums_by_key(facts, "load_date"), store.path(run, "sales_sums"), "load_date")
        store.commit_days(SUMS_ZONE, new, run, {day: {"load": new[day]} for day in new})
    return sorted(new)


def refresh_sales_summary(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> DataFrame:
    """Sales by order month, country and status over all that ``warehouse_dir`` holds."""
    store = Store(spark, warehouse_dir, tables_dir)
    now = LoadedTables(store)
    add_new_sums(store)
    runs = {day: run for day, (run, _) in store.committed(SUMS_ZONE).items() if day in now.runs}
    replaced = F.coalesce(F.col("load_date").isin(*runs), F.lit(False))
    sums = _sums_at_start(store).where(~replaced).unionByName(store.read_days(SUMS_ZONE, "sales_sums", runs, SUMS_SCHEMA))
    return reports.sums_by_name(sums, now.dim_customers, now.dim_status)
