"""Estimates stay within their stated errors against exact answers."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.plans import reports
from tests.conftest import tables

DATA = tables("sf0.01")


def test_distinct_customers_within_five_percent(spark):
    est = reports.approx_distinct_customers(spark, DATA)
    ext = spark.read.parquet(f"{DATA}/sales_extract.parquet")
    cust = F.rtrim("customerid")
    rows = ext.where(F.col("customerid").isNotNull() & (cust != "")).select("load_date", cust.alias("c"))
    day = rows.groupBy("load_date").agg(F.countDistinct("c").alias("d"))
    month = rows.groupBy(F.trunc("load_date", "month").alias("m")).agg(F.countDistinct("c").alias("md"))
    joined = est.join(day, "load_date").join(month, F.trunc("load_date", "month") == F.col("m"))
    total = joined.count()
    ok = joined.where((F.abs(F.col("customers_est") - F.col("d")) <= 0.05 * F.col("d"))
                      & (F.abs(F.col("month_est") - F.col("md")) <= 0.05 * F.col("md"))).count()
    assert total == est.count() and ok >= 0.95 * total


def test_quantiles_within_one_percent_rank(spark):
    est = reports.approx_line_sales_quantiles(spark, DATA)
    st = spark.read.parquet(f"{DATA}/staging_sales.parquet").where(
        F.col("sales").isNotNull() & F.col("order_date").isNotNull())
    g = st.select(F.when(F.col("territory") == "", "not specified").otherwise(F.col("territory")).alias("territory"),
                  F.year("order_date").alias("year"), F.col("sales").cast("double").alias("s"))
    w = Window.partitionBy("territory", "year")
    ranked = g.withColumn("n", F.count(F.lit(1)).over(w)).withColumn(
        "lo", F.rank().over(w.orderBy("s"))).withColumn("hi", F.count(F.lit(1)).over(w.orderBy("s")))
    keys = ["territory", "year"]
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        e = est.select(F.col("territory").alias("et"), F.col("year").alias("ey"), col)
        check = ranked.join(e, F.col("territory").eqNullSafe(F.col("et")) & (F.col("year") == F.col("ey"))).where(
            F.col("s") == F.col(col))
        # some copy of the value has a rank within 0.01 n of q n (a returned
        # value is a sample, so groups under 100 rows get one rank of rounding)
        slack = F.greatest(0.01 * F.col("n"), F.lit(1.0))
        good = check.where((F.col("lo") <= q * F.col("n") + slack) & (F.col("hi") >= q * F.col("n") - slack))
        assert good.select(*keys).distinct().count() == est.count()
    exact = g.groupBy("territory", "year").count().select(
        F.col("territory").alias("et"), F.col("year").alias("ey"), "count")
    joined = est.join(exact, F.col("territory").eqNullSafe(F.col("et")) & (F.col("year") == F.col("ey")))
    assert joined.count() == est.count() and joined.where(F.col("lines") != F.col("count")).count() == 0


def test_heavy_customers_are_all_found(spark):
    est = reports.approx_heavy_customers(spark, DATA)
    ext = spark.read.parquet(f"{DATA}/sales_extract.parquet").select(
        F.trunc("load_date", "month").alias("month"), "customerid")
    n = ext.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    c = ext.where(F.col("customerid").isNotNull() & (F.col("customerid") != "")).groupBy(
        "month", "customerid").agg(F.count(F.lit(1)).alias("c"))
    must = c.join(n, "month").where(F.col("c") >= 0.01 * F.col("n"))
    assert must.join(est, ["month", "customerid"], "left_anti").count() == 0
    bad = est.join(c, ["month", "customerid"]).join(n, "month").where(
        (F.abs(F.col("lines_est") - F.col("c")) > 0.001 * F.col("n")) | (F.col("c") < 0.009 * F.col("n")))
    assert bad.count() == 0
