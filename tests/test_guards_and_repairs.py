"""NULL guards, accounts of lines, resumed backfills, repaired facts and single-table jobs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from starhouse.operators import audits
from starhouse.plans import  warehouse
from starhouse.schemas import FACT_SCHEMA
from starhouse.sources.store import Store
from tests.conftest import tables

SMALL = tables("sf0.001")
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


def rows(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


@pytest.fixture
def copied_tables(spark, tmp_path):
    """The small tables, with a function that replaces one of them."""
    def replace(name, change):
        for table in ("staging_sales", "dim_customers", "dim_products", "dim_status", "fact_sales"):
            df = spark.read.parquet(f"{SMALL}/{table}.parquet")
            (change(df) if table == name else df).write.parquet(f"{tmp_path}/tables/{table}.parquet")
        return f"{tmp_path}/tables"
    return replace


@pytest.mark.parametrize("job, zone, column", [
    (warehouse.scd2_merge_customers, "dim_customers", "contact_lastname"), (warehouse.dim_products_literal, "dim_products", "product_line"),
    (warehouse.refresh_dimensions, "dimensions", "city")])
def test_a_null_in_a_dimension_fails_its_load_before_the_marker(spark, copied_tables, tmp_path, job, zone, column):
    table = "dim_products" if column == "product_line" else "dim_customers"
    pk = table[4:-1] + "_pk"

    def blank(df):
        return df.withColumn(column, F.when(F.col(pk) != df.agg(F.min(pk)).first()[0], F.col(column)))

    folder, target = copied_tables(table, blank), str(tmp_path / "warehouse")
    with pytest.raises(audits.AuditFailed, match=column):
        job(spark, folder, warehouse_dir=target)
    assert Store(spark, target).committed(zone) == {}
    assert job(spark, folder, warehouse_dir=target, skip_null_check=True).count() > 0
    assert len(Store(spark, target).committed(zone)) == 1


def test_lost_and_multiplied_lines_fail_the_account(spark):
    # made-up lines of one file
    day = dt.date(2024, 1, 1)
    landed = spark.createDataFrame([(day, "a", None, ""), (day, "a", "", None), (day, "a", "", None), (day, "a", "x", "y")],
                                   "load_date date, file_name string, city string, country string")
    quarantine = landed.where("city = 'x'")
    staged = spark.createDataFrame([(1, day, "a"), (2, day, "a")], "sales_sk long, load_date date, file_name string")
    fact = spark.createDataFrame([(1, 5), (2, None)], "sales_sk long, sales int")
    account = audits.account_for_lines(landed, quarantine, staged, fact)
    assert [tuple(r)[2:] for r in account.collect()] == [(4, 1, 1, 2, 2, 5)]
    audits.require_all_lines(account)
    for bad in ((landed, quarantine, staged.where("sales_sk = 1"), fact), (landed, quarantine, staged, fact.union(fact)),
                (landed, quarantine, staged, fact.where("sales_sk = 1"))):
        with pytest.raises(audits.LinesLost):
            audits.require_all_lines(audits.account_for_lines(*bad))


def test_repairing_facts_again_changes_nothing(spark, copied_tables, tmp_path):
    once = warehouse.repair_fact_table(spark, SMALL, warehouse_dir=str(tmp_path / "one"))
    assert once.count() < spark.read.parquet(f"{SMALL}/fact_sales.parquet").count()
    folder = copied_tables("fact_sales", lambda _: once)
    assert rows(warehouse.repair_fact_table(spark, folder, warehouse_dir=str(tmp_path / "two"))) == rows(once)


def test_transformed_lines(spark, tmp_path):
    lines = spark.read.parquet(f"{SMALL}/sales_extract.parquet")
    out = warehouse.transform_extract(spark, SMALL, str(tmp_path))
    assert "msrp" not in out.columns

    def parsed(text):
        parts = (text or "").split("-")
        try:
            return dt.date(*map(int, parts)) if len(parts) == 3 and len(parts[0]) == 4 and text.replace("-", "").isdigit() else None
        except ValueError:
            return None

    want = Counter((r.file_name, r.line_no, parsed(r.orderdate), parsed(r.shipdate), r.msrp, r.sales) for r in lines.collect()
                   if parsed(r.orderdate) and (not r.shipdate or parsed(r.shipdate)))
    assert rows(out, "file_name", "line_no", "order_date", "ship_date", "suggested_retail_price", "sales") == want
    kept = spark.read.parquet(f"{tmp_path}/runs/*/transform_quarantine").count()
    assert kept == lines.count() - sum(want.values()) > 0
