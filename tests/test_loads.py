"""Daily loads, reruns, reloads, resumed runs and backfills on the small tables."""

import datetime as dt
import tempfile

import pytest
from starhouse.schemas import FACT_SCHEMA
from starhouse.sources.store import Store
from tests.conftest import tables

SMALL = tables("sf0.001")
FACT_COLS = [f.name for f in FACT_SCHEMA.fields]


def fresh():
    return tempfile.mkdtemp(prefix="wh-", dir="/tmp")


def rows(df, cols=FACT_COLS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def without_keys(df):
    cols = [c for c in FACT_COLS if c not in ("sales_sk", "customer_fk", "product_fk", "status_fk")]
    return rows(df, cols)


def extract_days(spark, n):
    ext = spark.read.parquet(f"{SMALL}/sales_extract.parquet")
    days = sorted(r[0] for r in ext.select("load_date").distinct().collect())
    return days[:n]


def test_first_load_keys_are_null_only_for_null_tuples(spark):
    from starhouse.plans import warehouse
    from starhouse.schemas import CUSTOMERS, PRODUCTS
    fact = warehouse.first_load(spark, SMALL, warehouse_dir=fresh())
    from starhouse.operators.extract import split_valid
    valid, _ = split_valid(spark.read.parquet(f"{SMALL}/sales_extract.parquet"), once=False)
    # every valid line, repeats kept, gives exactly one fact row
    assert fact.count() == valid.count()
    joined = fact
    # a line's product key is NULL exactly when one of its product values is
    null_product = valid.where(" OR ".join(f"{c} IS NULL" for c in PRODUCTS.tracked)).count()
    null_customer = valid.where(" OR ".join(f"{c} IS NULL" for c in CUSTOMERS.tracked)).count()
    assert joined.where("product_fk IS NULL").count() == null_product
    assert joined.where("customer_fk IS NULL").count() == null_customer
    assert joined.where("status_fk IS NULL").count() == valid.where("status IS NULL").count()
    assert joined.select("sales_sk").distinct().count() == fact.count()


def test_a_committed_run_without_its_folder_is_an_error(spark):
    store = Store(spark, fresh(), SMALL)
    assert store.committed("days") == {}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read_days("days", "fact_sales", {dt.date(2024, 1, 1): "gone"}, FACT_SCHEMA).count()
