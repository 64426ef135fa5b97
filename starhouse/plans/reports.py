"""Reporting, audit and lookup jobs: read the tables, return the answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import approx, audits, dimensions, extract, facts, reports
from starhouse.operators.keys import assign_keys, max_value
from starhouse.schemas import (CUSTOMERS, DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, PRODUCTS,
                               STAGING_FIELDS)
from starhouse.sources.tables import Tables


# ---- star schema and staging reports -------------------------------------------------

def star_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and quantity by order year, quarter, product line and territory."""
    t = Tables(spark, tables_dir)
    return reports.star_summary(t.fact_sales, t.dim_products, t.dim_customers)


def sales_by_month_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, quantity, orders and customers per country."""
    return reports.sales_by_month_country(Tables(spark, tables_dir).staging_sales)


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact sales rolled up month -> quarter -> year -> total."""
    return reports.sales_rollup(Tables(spark, tables_dir).fact_sales)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best customers of each year by staged sales."""
    return reports.top_customers(Tables(spark, tables_dir).staging_sales, k)


def top_products_per_line(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best-selling product codes of each product line by quantity."""
    return reports.top_products_per_line(Tables(spark, tables_dir).staging_sales, k)


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by day of the week of the order date."""
    return reports.weekday_sales(Tables(spark, tables_dir).staging_sales)


def ship_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to shipment per territory and year."""
    return reports.ship_delay_stats(Tables(spark, tables_dir).staging_sales)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per order."""
    return reports.order_totals(Tables(spark, tables_dir).staging_sales)


def new_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers counted by the month of their first staged order."""
    return reports.new_customers_per_month(Tables(spark, tables_dir).staging_sales)


def product_line_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product line's share of its year's sales."""
    return reports.product_line_share(Tables(spark, tables_dir).staging_sales)


def customer_rfm(spark: SparkSession, tables_dir: str, at: str = "2024-01-01") -> DataFrame:
    """Recency, frequency and monetary value per customer at a reference date."""
    return reports.customer_rfm(Tables(spark, tables_dir).staging_sales, at)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product's unit price was first and last seen."""
    return reports.product_price_history(Tables(spark, tables_dir).staging_sales)


def ship_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines shipped before they were ordered (kept, not rejected)."""
    return reports.ship_before_order(Tables(spark, tables_dir).staging_sales)


def late_order_lines(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per load date, lines ordered more than ``days`` before loading."""
    return reports.late_order_lines(Tables(spark, tables_dir).staging_sales, days)


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and line number pairs held by several staging rows."""
    return reports.duplicate_order_lines(Tables(spark, tables_dir).staging_sales)


def duplicate_staging_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows repeating the same 18 input values under other keys."""
    return reports.duplicate_staging_lines(Tables(spark, tables_dir).staging_sales, STAGING_FIELDS)


def fact_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines, keys and sales against staging, per load date."""
    t = Tables(spark, tables_dir)
    return reports.fact_reconcile(t.staging_sales, t.fact_sales)


# ---- audits -------------------------------------------------------------------------

def audit_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated declared keys of staging, the dimensions and the facts."""
    t = Tables(spark, tables_dir)
    return audits.audit_unique({
        "staging_sales": (t.staging_sales, "sales_sk"),
        "dim_products": (t.dim_products, "product_pk"),
        "dim_customers": (t.dim_customers, "customer_pk"),
        "dim_status": (t.dim_status, "status_pk"),
        "fact_sales": (t.fact_sales, "sales_sk"),
    })


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the required dimension columns and the staging columns feeding them."""
    t = Tables(spark, tables_dir)
    return audits.audit_not_null({name: (getattr(t, name), cols)
                                  for name, cols in audits.NOT_NULL_COLUMNS.items()})


def audit_foreign_keys(spark: SparkSession, tables_dir: str, start=DEFAULT_CALENDAR_START,
                       end=DEFAULT_CALENDAR_END) -> DataFrame:
    """NULL and orphan keys for each of the fact table's five relations."""
    t = Tables(spark, tables_dir)
    calendar = audits.calendar_keys(spark, start, end)
    return audits.audit_foreign_keys(t.fact_sales, {
        "order_date_fk": calendar, "ship_date_fk": calendar,
        "customer_fk": t.dim_customers.select("customer_pk"),
        "product_fk": t.dim_products.select("product_pk"),
        "status_fk": t.dim_status.select("status_pk"),
    })


def audit_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose type 2 history breaks the rules."""
    return audits.audit_customer_history(Tables(spark, tables_dir).dim_customers)


def audit_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product tuples with several current rows or inconsistent flags."""
    return audits.audit_product_history(Tables(spark, tables_dir).dim_products)


def repair_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean type 2 customer history rebuilt from the stored one."""
    return audits.repair_customer_history(Tables(spark, tables_dir).dim_customers)


def customer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute change in customer history."""
    return audits.customer_change_log(Tables(spark, tables_dir).dim_customers)


# ---- dimension reads ----------------------------------------------------------------

def product_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and price changes between consecutive versions of each product code."""
    return audits.product_change_log(Tables(spark, tables_dir).dim_products)


def sales_then_and_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales per city, by the customers' places then and now."""
    return reports.sales_then_and_now(Tables(spark, tables_dir).staging_sales)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing extract lines per load date, file and field, to chase suppliers of bad files."""
    return reports.quarantine_summary(extract.validate(Tables(spark, tables_dir).sales_extract))


def dim_customers_as_of(spark: SparkSession, tables_dir: str, at: str = "2022-06-30") -> DataFrame:
    """Customer versions valid on ``at``: start_date <= at < end_date."""
    dim = Tables(spark, tables_dir).dim_customers
    return dim.where((F.col("start_date") <= F.lit(at).cast("date")) & (F.lit(at).cast("date") < F.col("end_date")))


def dim_products_as_of(spark: SparkSession, tables_dir: str, at: str = "2022-06-30") -> DataFrame:
    """Product price versions valid on ``at``."""
    dim = Tables(spark, tables_dir).dim_products
    return dim.where((F.col("start_date") <= F.lit(at).cast("date")) & (F.lit(at).cast("date") < F.col("end_date")))


def current_customers(spark: SparkSession, tables_dir: str, by: str = "flag") -> DataFrame:
    """Current customer versions by flag or open end date, marking disagreement."""
    dim = Tables(spark, tables_dir).dim_customers
    return dimensions.current_rows(dim, by).withColumn("disagree", dimensions.flag_disagrees())


def touched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows whose customer appears in staging."""
    t = Tables(spark, tables_dir)
    return dimensions.touched_members(t.dim_customers, t.staging_sales, "customer_id")


def latest_open_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product code, the open row with the highest key."""
    return dimensions.latest_open(Tables(spark, tables_dir).dim_products, "product_code", "product_pk")


def max_key_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the highest key among its open rows."""
    return dimensions.max_key_per_member(Tables(spark, tables_dir).dim_customers, "customer_id", "customer_pk")


def expire_latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension after clearing each staged code's newest open row."""
    t = Tables(spark, tables_dir)
    return dimensions.expire_latest(t.dim_products, t.staging_sales, PRODUCTS)


def expire_latest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after clearing each staged customer's newest open row."""
    t = Tables(spark, tables_dir)
    return dimensions.expire_latest(t.dim_customers, t.staging_sales, CUSTOMERS)


def distinct_product_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged product tuples with their line counts."""
    return dimensions.distinct_members(Tables(spark, tables_dir).staging_sales, PRODUCTS,
                                       territory_default=False)


def distinct_customer_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged customer tuples (empty territory as 'not specified')."""
    return dimensions.distinct_members(Tables(spark, tables_dir).staging_sales, CUSTOMERS)


def distinct_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged statuses, compared exactly, with line counts."""
    return dimensions.distinct_statuses(Tables(spark, tables_dir).staging_sales)


def new_product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged product tuples equal to no current product row."""
    t = Tables(spark, tables_dir)
    members = dimensions.distinct_members(t.staging_sales, PRODUCTS, with_lines=False)
    return dimensions.unmatched_members(members, t.dim_products, PRODUCTS)


def new_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customer tuples equal to no current customer row."""
    t = Tables(spark, tables_dir)
    members = dimensions.distinct_members(t.staging_sales, CUSTOMERS, with_lines=False)
    return dimensions.unmatched_members(members, t.dim_customers, CUSTOMERS)


def new_statuses_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged statuses NOT IN the status list, three-valued logic included."""
    t = Tables(spark, tables_dir)
    return dimensions.new_statuses_not_in(t.staging_sales, t.dim_status)


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free keys for the distinct staged customer tuples after the current maximum."""
    t = Tables(spark, tables_dir)
    members = dimensions.distinct_members(t.staging_sales, CUSTOMERS, with_lines=False)
    return assign_keys(members, CUSTOMERS.tracked, "key", max_value(t.dim_customers, "customer_pk"))


# ---- lookups and fact builds ---------------------------------------------------------

def date_lookup(spark: SparkSession, tables_dir: str, start=DEFAULT_CALENDAR_START,
                end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Order and ship date keys of every staging line."""
    lines = Tables(spark, tables_dir).staging_sales.select("sales_sk", "order_date", "ship_date")
    return facts.lookup_dates(lines, start, end).select("sales_sk", "order_date_fk", "ship_date_fk")


def product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys of every staging line over all versions (fan-out visible)."""
    t = Tables(spark, tables_dir)
    lines = t.staging_sales.select("sales_sk", *PRODUCTS.tracked)
    return facts.lookup_member(lines, t.dim_products, PRODUCTS, "product_fk",
                               territory_default=False).select("sales_sk", "product_fk")


def customer_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys of every staging line over all versions."""
    t = Tables(spark, tables_dir)
    lines = t.staging_sales.select("sales_sk", *CUSTOMERS.tracked)
    return facts.lookup_member(lines, t.dim_customers, CUSTOMERS, "customer_fk").select(
        "sales_sk", "customer_fk")


def status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status key of every staging line."""
    t = Tables(spark, tables_dir)
    lines = t.staging_sales.select("sales_sk", "status")
    return facts.lookup_status(lines, t.dim_status).select("sales_sk", "status_fk")


def fact_current_only(spark: SparkSession, tables_dir: str, start=DEFAULT_CALENDAR_START,
                      end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Facts of all staging lines against current dimension versions only."""
    t = Tables(spark, tables_dir)
    return facts.build_facts(t.staging_sales, t.dim_products, t.dim_customers, t.dim_status,
                             start, end, current_only=True)


def fact_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's customer version valid on its order date."""
    t = Tables(spark, tables_dir)
    return facts.point_in_time_customers(t.staging_sales, t.dim_customers)


# ---- extract checks -----------------------------------------------------------------

def validate_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct extract line failing conversion, with its first failing field."""
    return extract.validate(Tables(spark, tables_dir).sales_extract)


def extract_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty and invalid counts per load date and field."""
    return extract.profile(Tables(spark, tables_dir).sales_extract)


def dedupe_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct extract lines with how often each was delivered."""
    return extract.dedupe(Tables(spark, tables_dir).sales_extract)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived after their load day."""
    return extract.late_files(Tables(spark, tables_dir).sales_extract)


def copied_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated inside one file under other line numbers."""
    return extract.copied_lines(Tables(spark, tables_dir).sales_extract)


def normalize_missing(spark: SparkSession, tables_dir: str, tokens=("NULL", "N/A")) -> DataFrame:
    """Extract text with listed missing-value tokens blanked."""
    return extract.normalize_missing(Tables(spark, tables_dir).sales_extract, tokens)


# ---- estimates ----------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per load day and per month."""
    return approx.approx_distinct_customers(Tables(spark, tables_dir).sales_extract)


def approx_line_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line sales per territory and year."""
    return approx.approx_line_sales_quantiles(Tables(spark, tables_dir).staging_sales)


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of a month's extract lines."""
    return approx.heavy_customers(Tables(spark, tables_dir).sales_extract)
