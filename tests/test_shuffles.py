"""Jobs over all extract lines shuffle and store them no more often than they must."""

import re
import tempfile

from pyspark.sql import functions as F

from starhouse.operators import extract, facts
from starhouse.schemas import STAGING_SCHEMA, TABLE_SCHEMAS
from starhouse.session import checkpoint_dir, list_folder
from starhouse.sources import zones
from tests.conftest import tables

SMALL = tables("sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copied_lines_shuffles_no_texts(spark):
    lines = spark.read.parquet(f"{SMALL}/sales_extract.parquet")
    keys = re.findall(r"hashpartitioning\((.*)\)", plan_of(extract.copied_lines(lines)))
    assert keys and not any("customername" in k for k in keys)


def test_dedupe_counts_lines_after_their_shuffle_only(spark):
    plan = plan_of(extract.dedupe(spark.read.parquet(f"{SMALL}/sales_extract.parquet")))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]


def test_staging_stores_lines_once_and_numbers_the_valid_ones_without_gaps(spark):
    folder = f"{checkpoint_dir(spark)}/starhouse-tables"
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/made-for-the-test")
    before = len(list_folder(spark, folder))
    staged, quarantine = extract.stage(spark.read.parquet(f"{SMALL}/sales_extract.parquet"), 10)
    assert len(list_folder(spark, folder)) == before + 1
    n, low, high, keys = staged.agg(F.count("*"), F.min("sales_sk"), F.max("sales_sk"), F.countDistinct("sales_sk")).first()
    assert (low, high, keys) == (11, 10 + n, n) and quarantine.count() > 0


def test_fact_lookups_shuffle_no_texts(spark):
    lines = spark.createDataFrame([], STAGING_SCHEMA)
    statuses = spark.createDataFrame([], "status_pk long, status string")
    plan = plan_of(facts.facts_from_members(lines, lines.withColumn("product_pk", F.lit(1)), lines.withColumn("customer_pk", F.lit(1)), statuses))
    assert "product_fk" in plan and not re.search(r"hashpartitioning\([^)]*(product_line|customer_name)", plan)


def test_fact_builds_shuffle_no_texts(spark):
    lines = spark.createDataFrame([], STAGING_SCHEMA)
    dims = [spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("dim_products", "dim_customers", "dim_status")]
    plan = plan_of(facts.build_facts(lines, *dims))
    assert "product_fk" in plan and not re.search(r"hashpartitioning\([^)]*(product_line|customer_name)", plan)


def test_lines_of_one_day_are_landed_where_they_are_read(spark):
    path = tempfile.mkdtemp(prefix="raw-") + "/raw"
    lines = spark.read.parquet(f"{SMALL}/sales_extract.parquet").repartition(3)
    zones.write_raw(lines, path, "2024-05-06")
    assert sum(name.endswith(".csv.gz") for name in list_folder(spark, f"{path}/load_date=2024-05-06")) == 3
    back = zones.read_raw(spark, path)
    want = lines.withColumn("load_date", F.lit("2024-05-06").cast("date")).select(*back.columns)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_landed_files_are_compressed(spark):
    path = tempfile.mkdtemp(prefix="raw-") + "/raw"
    zones.write_raw(spark.read.parquet(f"{SMALL}/sales_extract.parquet").limit(5), path)
    names = [name for day in list_folder(spark, path) if day.startswith("load_date=") for name in list_folder(spark, f"{path}/{day}")]
    assert names and all(name.endswith(".csv.gz") for name in names)
