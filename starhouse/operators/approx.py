"""Cheap estimates for dashboards: distinct customers, sales quantiles, heavy customers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import default_blank

# HyperLogLog++ relative standard deviation; 5% error at 95% needs < 2.5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Customers a frequent-items sketch tracks: counts err by at most 3.5 / 10,000 of all lines.
TRACKED_CUSTOMERS = 10_000


def approx_distinct_customers(extract: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per load day and per calendar month.

    Both are HyperLogLog++ sketches merged across tasks (a fixed-size state
    per group), so no task or driver ever holds the customer list.
    """
    cust = F.rtrim(F.col("customerid"))
    # NULL and blank ids are not counted, but their days and months are still reported
    rows = extract.select(
        "load_date", F.nullif(cust, F.lit("")).alias("customer"), F.trunc("load_date", "month").alias("month"))
    days = rows.groupBy("load_date", "month").agg(
        F.approx_count_distinct("customer", rsd).cast("double").alias("customers_est"))
    months = rows.groupBy("month").agg(
        F.approx_count_distinct("customer", rsd).cast("double").alias("month_est"))
    return days.join(months, "month").select("load_date", "customers_est", "month_est")


def approx_line_sales_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = staging.where(F.col("sales").isNotNull() & F.col("order_date").isNotNull()).select(
        default_blank(F.col("territory")).alias("territory"),
        F.year("order_date").cast("int").alias("year"), F.col("sales").cast("double").alias("sales"))
    out = rows.groupBy("territory", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return out.select("territory", "year", "lines", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99"))


def heavy_customers(extract: DataFrame, share: float = 0.01, tracked: int = TRACKED_CUSTOMERS) -> DataFrame:
    """Customers holding at least ``share`` of a month's extract lines, with about how many.

    Each task keeps a frequent-items sketch per month, so memory does not grow
    with the number of customers.  A count is never too low, and too high by at
    most 3.5 / ``tracked`` of the month's lines; a customer that much below
    ``share`` may be listed.
    """
    most = math.ceil(1.1 / share) + 2  # how many can reach the share, errors, NULL and blanks included
    months = extract.groupBy(F.trunc("load_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(customerid, {most}, {max(tracked, most)})").alias("_top"))
    top = months.select("month", "_n", F.explode("_top").alias("_c")).select("month", "_n", "_c.*")
    return top.where((F.col("item") != "") & (F.col("count") >= F.col("_n") * share)).select(
        "month", F.col("item").alias("customerid"), F.col("count").cast("double").alias("lines_est"))
