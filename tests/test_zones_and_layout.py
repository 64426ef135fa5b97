"""Landing keeps text byte for byte; staging and layout keep every row."""

import tempfile

from pyspark.sql import functions as F

from starhouse.operators import extract
from starhouse.plans import warehouse
from starhouse.schemas import EXTRACT_SCHEMA, STAGING_FIELDS
from starhouse.sources import zones
from tests.conftest import tables

SMALL = tables("sf0.001")


def test_raw_zone_round_trip_keeps_every_value(spark):
    # made up for the test: awkward text values
    values = ['He said "hi", then left', "  padded  ", "", None, "\\N", "NA", "NULL", "Ünïcødé, ok", "two\nlines", "a\rb", "c\r\nd, e"]
    rows = []
    for i, v in enumerate(values):
        fields = [v] * 18
        rows.append(("f.csv", i + 2, __import__("datetime").date(2024, 1, 1),
                     __import__("datetime").datetime(2024, 1, 1, 5, 6, 7, 123456), *fields))
    df = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    path = tempfile.mkdtemp(prefix="raw-", dir="/tmp") + "/raw"
    zones.write_raw(df, path)
    back = zones.read_raw(spark, path)
    assert sorted(map(tuple, back.select(*df.columns).collect()), key=lambda r: r[1]) == \
        sorted(map(tuple, df.collect()), key=lambda r: r[1])


def test_landing_a_day_again_replaces_it(spark):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    ext = spark.read.parquet(f"{SMALL}/sales_extract.parquet")
    day = ext.agg(F.min("load_date")).first()[0]
    first = warehouse.extract_land(spark, SMALL, [day], warehouse_dir=wh)
    n = first.count()
    again = warehouse.extract_land(spark, SMALL, [day], warehouse_dir=wh)
    assert again.count() == n == ext.where(F.col("load_date") == day).count()


def test_stage_extract_keys_and_quarantine(spark):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    staged = warehouse.stage_extract(spark, SMALL, warehouse_dir=wh)
    stored_max = spark.read.parquet(f"{SMALL}/staging_sales.parquet").agg(F.max("sales_sk")).first()[0]
    assert staged.agg(F.min("sales_sk")).first()[0] > stored_max
    assert staged.select("sales_sk").distinct().count() == staged.count()
    ext = spark.read.parquet(f"{SMALL}/sales_extract.parquet")
    failing = extract.validate(ext).count()
    assert staged.count() + failing == ext.distinct().count()


def test_table_layout_keeps_the_multiset_of_rows(spark):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    out = warehouse.table_layout(spark, tables("sf0.01"), warehouse_dir=wh)
    src = spark.read.parquet(f"{tables('sf0.01')}/staging_sales.parquet").select(*out.columns)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    files = spark.read.parquet(f"{wh}/staging_sales").select(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"), "customer_id")
    per_customer = files.groupBy("customer_id").agg(F.countDistinct("task").alias("tasks"),
                                                    F.count(F.lit(1)).alias("rows"))
    share = src.count() / int(spark.conf.get("spark.sql.shuffle.partitions"))
    # every customer below one task's share is written by a single task;
    # a hotter one is spread over just enough tasks
    assert per_customer.where((F.col("rows") <= share) & (F.col("tasks") > 1)).count() == 0
    spread = per_customer.where(F.col("rows") > share).collect()
    assert all(r.tasks <= -(-r.rows // int(share)) for r in spread)
    assert set(STAGING_FIELDS) <= set(out.columns)


def test_table_layout_leaves_no_more_files_than_its_rows_need(spark):
    out = warehouse.table_layout(spark, SMALL, warehouse_dir=tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    assert len(out.inputFiles()) == out.select("load_date").distinct().count()
