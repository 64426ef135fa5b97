"""Dimension loads, first load, calendar, layout and extract-zone jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import calendar_rows, to_pydate
from starhouse.operators import audits, dimensions, extract, facts, scd2
from starhouse.operators.keys import assign_keys, max_value
from starhouse.schemas import (CUSTOMERS, DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, EXTRACT_FIELDS,
                               INITIAL_CALENDAR, PRODUCTS, STAGING_FIELDS, STAGING_SCHEMA)
from starhouse.sources import layout, zones
from starhouse.sources.store import Store
from starhouse.sources.tables import read_table



def _latest_staging_day(staging: DataFrame) -> _dt.date:
    return staging.agg(F.max("load_date")).first()[0]


# ---- dimension loads ------------------------------------------------------------------

def _write_dimension(df: DataFrame, path: str, name: str, columns: list, skip_null_check: bool) -> DataFrame:
    """Write a dimension, counting NULLs in its required columns on the way; any fail the load."""
    guard = audits.NullGuard(name, columns)
    written = zones.write_parquet(guard.watch(df), path)
    guard.check(skip_null_check)
    return written


def _merge_job(spark, tables_dir, spec, day, warehouse_dir, skip_null_check):
    staging = read_table(spark, tables_dir, "staging_sales")
    day = to_pydate(day) if day else _latest_staging_day(staging)
    batch = staging.where(F.col("load_date") == F.lit(day))
    result = scd2.merge(read_table(spark, tables_dir, spec.name), batch, spec)
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    merged = _write_dimension(result.dimension, store.path(run, spec.name), spec.name, spec.columns, skip_null_check)
    zones.write_parquet(result.refused, store.path(run, f"refused_{spec.name}"))
    store.commit(spec.name, day, run)
    return merged.select(*spec.columns)


def scd2_merge_customers(spark: SparkSession, tables_dir: str, day=None,
                         warehouse_dir: str | None = None, skip_null_check: bool = False) -> DataFrame:
    """Merge one staging load date's customers as type 2 history (default:
    the latest load date); writes the new snapshot and the refused tuples."""
    return _merge_job(spark, tables_dir, CUSTOMERS, day, warehouse_dir, skip_null_check)


def scd2_merge_products(spark: SparkSession, tables_dir: str, day=None,
                        warehouse_dir: str | None = None, skip_null_check: bool = False) -> DataFrame:
    """Merge one staging load date's products as type 2 history."""
    return _merge_job(spark, tables_dir, PRODUCTS, day, warehouse_dir, skip_null_check)


def _literal_job(spark, tables_dir, spec, day, warehouse_dir, skip_null_check):
    staging = read_table(spark, tables_dir, "staging_sales")
    day = to_pydate(day) if day else _latest_staging_day(staging)
    dim, refused = dimensions.load_literal(read_table(spark, tables_dir, spec.name), staging, spec, day)
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    out = _write_dimension(dim, store.path(run, spec.name), spec.name, spec.columns, skip_null_check)
    zones.write_parquet(refused, store.path(run, f"refused_{spec.name}"))
    store.commit(spec.name, day, run)
    return out


def dim_products_literal(spark: SparkSession, tables_dir: str, day=None,
                         warehouse_dir: str | None = None, skip_null_check: bool = False) -> DataFrame:
    """The product dimension loaded with the literal rules from all staging rows."""
    return _literal_job(spark, tables_dir, PRODUCTS, day, warehouse_dir, skip_null_check)


def dim_customers_literal(spark: SparkSession, tables_dir: str, day=None,
                          warehouse_dir: str | None = None, skip_null_check: bool = False) -> DataFrame:
    """The customer dimension loaded with the literal rules from all staging rows."""
    return _literal_job(spark, tables_dir, CUSTOMERS, day, warehouse_dir, skip_null_check)


def dim_status_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status list with the new non-NULL staged statuses added."""
    return dimensions.load_statuses(read_table(spark, tables_dir, "dim_status"),
                                    read_table(spark, tables_dir, "staging_sales"))


def _widened(staging: DataFrame, start, end):
    dates = staging.select(F.col("order_date").alias("d")).unionByName(staging.select(F.col("ship_date").alias("d")))
    lo, hi = dates.agg(F.min("d"), F.max("d")).first()
    start, end = to_pydate(start), to_pydate(end)
    if lo is not None:
        start = min(start, _dt.date(lo.year, 1, 1))
        end = max(end, _dt.date(hi.year, 12, 31))
    return start, end


def calendar_widen(spark: SparkSession, tables_dir: str, start=INITIAL_CALENDAR[0],
                   end=INITIAL_CALENDAR[1], warehouse_dir: str | None = None) -> DataFrame:
    """The calendar widened to whole years around every staged date, never
    shrinking [start, end]; the stored calendar is replaced by it."""
    lo, hi = _widened(read_table(spark, tables_dir, "staging_sales"), start, end)
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    out = zones.write_parquet(calendar_rows(spark, lo, hi), store.path(run, "dim_date"))
    store.commit("dim_date", hi, run, {"calendar": [lo.isoformat(), hi.isoformat()]})
    return out


def refresh_dimensions(spark: SparkSession, tables_dir: str, day=None,
                       warehouse_dir: str | None = None, skip_null_check: bool = False) -> DataFrame:
    """Refresh products, customers, calendar and statuses from staging in one
    run with one commit; returns one summary row per dimension.  A NULL in a
    required column fails the whole refresh unless the check is skipped."""
    staging = read_table(spark, tables_dir, "staging_sales")
    day = to_pydate(day) if day else _latest_staging_day(staging)
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    summary = []
    for spec in (PRODUCTS, CUSTOMERS):
        before = read_table(spark, tables_dir, spec.name)
        dim, refused = dimensions.load_literal(before, staging, spec, day)
        written = _write_dimension(dim, store.path(run, spec.name), spec.name, spec.columns, skip_null_check)
        zones.write_parquet(refused, store.path(run, f"refused_{spec.name}"))
        summary.append(_summary(spec.name, written, before))
    lo, hi = _widened(staging, *INITIAL_CALENDAR)
    summary.append(_summary("dim_date", zones.write_parquet(calendar_rows(spark, lo, hi),
                                                            store.path(run, "dim_date")), None))
    before = read_table(spark, tables_dir, "dim_status")
    statuses = _write_dimension(dimensions.load_statuses(before, staging), store.path(run, "dim_status"), "dim_status",
                                ["status_pk"], skip_null_check)
    summary.append(_summary("dim_status", statuses, before))
    store.commit("dimensions", day, run, {"calendar": [lo.isoformat(), hi.isoformat()]})
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out


def _summary(name, after: DataFrame, before: DataFrame | None) -> DataFrame:
    current = F.count_if(F.col("is_current")) if "is_current" in after.columns else F.count(F.lit(1))
    row = after.agg(F.count(F.lit(1)).alias("rows"), current.alias("current_rows"))
    before_rows = before.count() if before is not None else 0
    return row.select(F.lit(name).alias("dimension"), F.col("rows").cast("long"),
                      F.col("current_rows").cast("long"),
                      (F.col("rows") - F.lit(before_rows)).cast("long").alias("added_rows"))


# ---- fact builds ----------------------------------------------------------------------

def build_fact_table(spark: SparkSession, tables_dir: str, start=DEFAULT_CALENDAR_START,
                     end=DEFAULT_CALENDAR_END, warehouse_dir: str | None = None) -> DataFrame:
    """Create the fact table from all staging rows with lookups over every
    dimension version (fan-out kept); fails if the table already exists."""
    fact = facts.build_facts(read_table(spark, tables_dir, "staging_sales"),
                             read_table(spark, tables_dir, "dim_products"),
                             read_table(spark, tables_dir, "dim_customers"),
                             read_table(spark, tables_dir, "dim_status"), start, end)
    store = Store(spark, warehouse_dir, tables_dir)
    return zones.write_parquet(fact, f"{store.root}/fact_sales")


def repair_fact_table(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replace the stored facts by repaired ones: no fan-out copies, and only keys that the dimensions hold."""
    names = ("fact_sales", "staging_sales", "dim_customers", "dim_products", "dim_status")
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    repaired = zones.write_parquet(facts.repair_facts(*[read_table(spark, tables_dir, name) for name in names]), store.path(run, "fact_sales"))
    store.commit("fact_table", _dt.date.today(), run)
    return repaired


def first_load(spark: SparkSession, tables_dir: str, day=None, start=INITIAL_CALENDAR[0],
               end=INITIAL_CALENDAR[1], warehouse_dir: str | None = None) -> DataFrame:
    """All stages run once into an empty warehouse with the first-load
    rules: land, stage every valid line (repeats kept), load the four
    dimensions from empty, create the fact table, audit its foreign keys."""
    lines = read_table(spark, tables_dir, "sales_extract")
    day = to_pydate(day) if day else lines.agg(F.min("load_date")).first()[0]
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    zones.write_raw(lines, store.path(run, "raw"), day)
    landed = zones.read_raw(spark, store.path(run, "raw"))
    staged, _ = extract.stage(landed, 0, once=False)
    staging = zones.write_parquet(staged.select(*[f.name for f in STAGING_SCHEMA.fields]),
                                  store.path(run, "staging_sales"))
    empty_products = spark.createDataFrame([], read_table(spark, tables_dir, "dim_products").schema)
    empty_customers = spark.createDataFrame([], read_table(spark, tables_dir, "dim_customers").schema)
    dim_products, _ = dimensions.load_literal(empty_products, staging, PRODUCTS, day)
    dim_customers, _ = dimensions.load_literal(empty_customers, staging, CUSTOMERS, day)
    dim_products = zones.write_parquet(dim_products, store.path(run, "dim_products"))
    dim_customers = zones.write_parquet(dim_customers, store.path(run, "dim_customers"))
    zones.write_parquet(calendar_rows(spark, start, end), store.path(run, "dim_date"))
    statuses = assign_keys(staging.select(F.rtrim("status").alias("status")).distinct(), ["status"],
                           "status_pk", 0)
    dim_status = zones.write_parquet(statuses.select("status_pk", "status"), store.path(run, "dim_status"))
    fact = facts.build_facts(staging, dim_products, dim_customers, dim_status, start, end)
    fact = zones.write_parquet(fact, store.path(run, "fact_sales"))
    calendar = audits.calendar_keys(spark, start, end)
    zones.write_parquet(audits.audit_foreign_keys(fact, {
        "order_date_fk": calendar, "ship_date_fk": calendar,
        "customer_fk": dim_customers.select("customer_pk"),
        "product_fk": dim_products.select("product_pk"),
        "status_fk": dim_status.select("status_pk")}), store.path(run, "audit_foreign_keys"))
    store.commit("first_load", day, run)
    return fact


# ---- layout and extract zones ---------------------------------------------------------

def table_layout(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Staging rewritten distributed by customer, sorted by key, zstd."""
    store = Store(spark, warehouse_dir, tables_dir)
    path = f"{store.root}/staging_sales"
    layout.write_distributed(read_table(spark, tables_dir, "staging_sales"), path,
                             dist_key="customer_id", sort_key="sales_sk", partition_by="load_date")
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*[f.name for f in STAGING_SCHEMA.fields])


RAW_OUTPUT = ["load_date", "file_name", "line_no"] + EXTRACT_FIELDS


def extract_land(spark: SparkSession, tables_dir: str, days=None,
                 warehouse_dir: str | None = None) -> DataFrame:
    """Land extract lines unchanged as CSV, one folder per load date, and read
    the landed folders back as text.  Landing a date again replaces it."""
    store = Store(spark, warehouse_dir, tables_dir)
    lines = read_table(spark, tables_dir, "sales_extract")
    if days:
        days = [to_pydate(d) for d in days]
        lines = lines.where(F.col("load_date").isin(*days))
    else:
        days = [r[0] for r in lines.select("load_date").distinct().collect()]
    run = store.new_run()
    zones.write_raw(lines, store.path(run, "raw"))
    store.commit_days("raw", days, run)
    return read_landed(spark, store)


def read_landed(spark: SparkSession, store: Store) -> DataFrame:
    """The committed raw folders, one run per date."""
    by_run = {}
    for day, (run, _) in store.committed("raw").items():
        by_run.setdefault(run, []).append(day)
    out = None
    for run, days in by_run.items():
        part = zones.read_raw(spark, store.path(run, "raw")).where(F.col("load_date").isin(*days))
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], zones.RAW_SCHEMA)
        return out.select("load_date", F.col("file_name"), F.col("line_no").cast("int"), *EXTRACT_FIELDS)
    return out.select(*RAW_OUTPUT)


def transform_extract(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Parse dates and rename msrp; write the transformed zone per load date
    and quarantine lines whose dates fail."""
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    rows, quarantine = extract.transform(read_table(spark, tables_dir, "sales_extract"))
    out = zones.write_parquet(rows, store.path(run, "transformed"), "load_date")
    zones.write_parquet(quarantine, store.path(run, "transform_quarantine"), "load_date")
    return out


STAGED_OUTPUT = ["sales_sk", "load_date", "file_name", "line_no"] + STAGING_FIELDS


def stage_extract(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validated extract lines appended to staging with new keys above the
    stored ones; failing lines quarantined with their first failing field."""
    store = Store(spark, warehouse_dir, tables_dir)
    run = store.new_run()
    lines = read_table(spark, tables_dir, "sales_extract")
    first_key = max_value(read_table(spark, tables_dir, "staging_sales"), "sales_sk")
    staged, quarantine = extract.stage(lines, first_key)
    out = zones.write_parquet(staged, store.path(run, "staging_sales"), "load_date", clustered=True)
    zones.write_parquet(quarantine, store.path(run, "quarantine"), "load_date")
    # a date whose corrected lines all fail is replaced too, by no rows
    days = [r[0] for r in lines.where("load_date is not null").select("load_date").distinct().collect()]
    store.commit_days("stage", days, run)
    return out.select(*STAGED_OUTPUT)
