"""The warehouse as tables of Spark's catalog, laid out for joins by line key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import reports
from starhouse.session import work_dir
from starhouse.sources.tables import read_table

#: Lines and facts are bucketed by the key that they share.  It is unique, so
#: buckets stay even; by customer, the bucket of a large one would hold most rows.
BUCKET_KEYS = {"staging_sales": "sales_sk", "fact_sales": "sales_sk", "dim_customers": None, "dim_products": None, "dim_status": None}


def create_catalog_tables(spark: SparkSession, tables_dir: str, database: str, folder: str | None = None,
                          buckets: int | None = None) -> None:
    """Create the warehouse's tables in ``database`` from ``tables_dir``; tables that exist keep their rows.

    Files go to ``folder``, by default a new one in the work area.  ``buckets``
    defaults to the number of shuffle partitions: choose it so that a bucket fits a task.
    """
    folder = (folder or work_dir(spark)).rstrip("/")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for name, key in BUCKET_KEYS.items():
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            continue
        rows = read_table(spark, tables_dir, name)
        if key:
            writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        else:
            writer = rows.write
        writer.mode("errorifexists").format("parquet").option("compression", "zstd").option("path", f"{folder}/{name}").saveAsTable(f"`{database}`.`{name}`")


def reconcile_catalog(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Reconcile facts with staged lines per load date, from catalog tables that join without a shuffle.

    The tables are created first where ``database`` lacks them; by default it is a new one.
    """
    database = database or f"starhouse_{uuid.uuid4().hex[:12]}"
    create_catalog_tables(spark, tables_dir, database)
    return reports.fact_reconcile(spark.table(f"`{database}`.staging_sales"), spark.table(f"`{database}`.fact_sales"))
