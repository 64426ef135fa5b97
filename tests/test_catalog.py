"""Catalog tables hold the warehouse's rows and join without moving them."""

import uuid

from starhouse.plans import catalog, reports
from tests.conftest import normalized, tables

SMALL = tables("sf0.001")


def test_reconciling_catalog_tables_shuffles_only_the_daily_sums(spark, tmp_path):
    name = f"warehouse_{uuid.uuid4().hex[:8]}"
    catalog.create_catalog_tables(spark, SMALL, name, str(tmp_path), buckets=8)
    result = catalog.reconcile_catalog(spark, SMALL, name)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(load_date" in plan
    assert normalized(result.collect()) == normalized(reports.fact_reconcile(spark, SMALL).collect())


def test_existing_catalog_tables_keep_their_rows(spark, tmp_path):
    name = f"warehouse_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    statuses = spark.createDataFrame([(1, "Shipped")], "status_pk long, status string")
    statuses.write.option("path", f"{tmp_path}/own").saveAsTable(f"{name}.dim_status")
    catalog.create_catalog_tables(spark, SMALL, name, str(tmp_path), buckets=2)
    assert spark.table(f"{name}.dim_status").collect() == statuses.collect()
    assert spark.table(f"{name}.staging_sales").count() == spark.read.parquet(f"{SMALL}/staging_sales.parquet").count()
