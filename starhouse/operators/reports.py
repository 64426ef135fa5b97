"""Sales reports over staging and the star schema, for the dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.functions.dates import as_date, day_of_week, key_month, key_quarter, key_year
from starhouse.functions.text import default_blank
from starhouse.schemas import TOTAL_MONEY

# Top-k candidates are first ranked inside this many hash buckets of the
# ranked key, so no single task ranks every member of a group.
TOP_K_BUCKETS = 64


def money_sum(c: str | Column = "sales") -> Column:
    """Sum of money, NULLs skipped, 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_MONEY)


def top_k(df: DataFrame, group: list, order: list, tie: list, k: int,
          buckets: int = TOP_K_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """Exact top ``k`` rows per ``group`` by ``order`` (descending), ties
    broken by ``tie`` (ascending).

    Ranking runs twice: inside (group, hash bucket of the tie key) and then
    over the at most ``k * buckets`` survivors of each group.  Every member of
    a group's global top k is in the top k of its bucket, so the answer is
    exact, while no window ever holds a whole large group.
    """
    sort = [F.col(c).desc() for c in order] + [F.col(c).asc() for c in tie]
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in tie])) % buckets
    local = Window.partitionBy(*group, "_bucket").orderBy(*sort)
    survivors = (df.withColumn("_bucket", bucket)
                 .withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= k).drop("_bucket", "_local"))
    overall = Window.partitionBy(*group).orderBy(*sort)
    return (survivors.withColumn(rank_col, F.row_number().over(overall).cast("int"))
            .where(F.col(rank_col) <= k))


def star_summary(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales, quantity and lines by order year, quarter, product line and
    territory, attributes taken through the fact's surrogate keys."""
    key = F.col("order_date_fk")
    products = dim_products.select(F.col("product_pk"), F.col("product_line"))
    customers = dim_customers.select(F.col("customer_pk"), F.col("territory"))
    joined = (fact.select("order_date_fk", "product_fk", "customer_fk", "quantity_ordered", "sales")
              .join(products, F.col("product_fk") == F.col("product_pk"), "left")
              .join(customers, F.col("customer_fk") == F.col("customer_pk"), "left"))
    return (joined.groupBy(key_year(key).alias("year"), key_quarter(key).alias("quarter"),
                           "product_line", "territory")
            .agg(F.sum("sales").cast(TOTAL_MONEY).alias("sales"),
                 F.sum("quantity_ordered").cast("long").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def sales_by_month_country(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("order_date").isNotNull())
    return (rows.groupBy(F.trunc("order_date", "month").alias("month"), "country")
            .agg(money_sum().alias("sales"),
                 F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("long").alias("quantity"),
                 F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_id").alias("customers")))


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Month, quarter, year and grand totals; facts are summed by month before they are rolled up."""
    key = F.col("order_date_fk")
    months = fact.where(key.isNotNull()).groupBy(
        key_year(key).alias("year"), key_quarter(key).alias("quarter"), key_month(key).alias("month")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
    out = months.rollup("year", "quarter", "month").agg(
        F.sum("sales").cast(TOTAL_MONEY).alias("sales"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return out.select(level.cast("int").alias("level"), "year", "quarter", "month", "sales", "lines")


def top_customers(staging: DataFrame, k: int = 10) -> DataFrame:
    rows = staging.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    yearly = rows.groupBy(F.year("order_date").cast("int").alias("year"), "customer_id").agg(
        money_sum().alias("sales"))
    ranked = top_k(yearly, ["year"], ["sales"], ["customer_id"], k)
    return ranked.select("year", "rank", "customer_id", "sales")


def top_products_per_line(staging: DataFrame, k: int = 5) -> DataFrame:
    rows = staging.where(F.col("product_line").isNotNull() & F.col("product_code").isNotNull())
    per_code = rows.groupBy("product_line", "product_code").agg(
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("long").alias("quantity"))
    ranked = top_k(per_code, ["product_line"], ["quantity"], ["product_code"], k)
    return ranked.select("product_line", "rank", "product_code", "quantity")


def weekday_sales(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("order_date").isNotNull())
    dow = day_of_week(F.col("order_date"))
    out = rows.groupBy(dow.alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("lines"), money_sum().alias("sales"),
        F.sum("sales").alias("_sum"), F.count("sales").alias("_n"))
    return out.select("day_of_week", (~F.col("day_of_week").isin(0, 6)).alias("is_weekday"),
                      "lines", "sales",
                      F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
                      .alias("avg_line_sales"))


def ship_delay_stats(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    delay = F.datediff("ship_date", "order_date")
    rows = rows.select(default_blank(F.col("territory")).alias("territory"),
                       F.year("order_date").cast("int").alias("year"), delay.alias("delay"))
    return rows.groupBy("territory", "year").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("delay").cast("double").alias("avg_delay"),
        F.min("delay").cast("int").alias("min_delay"), F.max("delay").cast("int").alias("max_delay"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early_lines"))


def order_totals(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("order_number").isNotNull())
    return rows.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("long").alias("quantity"),
        money_sum().alias("sales"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.countDistinct("customer_id").alias("customers"))


def new_customers_per_month(staging: DataFrame) -> DataFrame:
    """Sums per customer and month come first, so a customer with very many lines is a few rows afterwards."""
    rows = staging.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = rows.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("_s"))
    first = monthly.groupBy("customer_id").agg(F.min(F.struct("month", "_s")).alias("_first"))
    return first.groupBy(F.col("_first.month").alias("month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_first._s"), F.lit(0)).cast(TOTAL_MONEY).alias("first_sales"))


def product_line_share(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("order_date").isNotNull() & F.col("product_line").isNotNull()
                         & F.col("sales").isNotNull())
    per_line = rows.groupBy(F.year("order_date").cast("int").alias("year"), "product_line").agg(
        F.sum("sales").cast(TOTAL_MONEY).alias("sales"))
    totals = per_line.groupBy("year").agg(F.sum("sales").alias("_total"))
    out = per_line.join(totals, "year")
    return out.select("year", "product_line", "sales",
                      F.when(F.col("_total") != 0, F.col("sales").cast("double")
                             / F.col("_total").cast("double")).alias("share"))


def customer_rfm(staging: DataFrame, at="2024-01-01") -> DataFrame:
    t = as_date(at)
    rows = staging.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
                         & (F.col("order_date") < t))
    return rows.groupBy("customer_id").agg(
        F.datediff(t, F.max("order_date")).cast("int").alias("recency_days"),
        F.countDistinct("order_number").alias("orders"),
        money_sum().alias("monetary"))


def product_price_history(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("product_code").isNotNull() & F.col("price_each").isNotNull()
                         & F.col("order_date").isNotNull())
    return rows.groupBy("product_code", "price_each").agg(
        F.min("order_date").alias("first_seen"), F.max("order_date").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("long").alias("quantity"))


def ship_before_order(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("ship_date") < F.col("order_date"))
    return rows.select("sales_sk", "order_date", "ship_date",
                       F.datediff("order_date", "ship_date").cast("int").alias("days_early"))


def late_order_lines(staging: DataFrame, days: int = 7) -> DataFrame:
    lag = F.datediff("load_date", "order_date")
    return staging.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > days, 1)).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag"))


def duplicate_order_lines(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("order_number").isNotNull() & F.col("order_line_number").isNotNull())
    return (rows.groupBy("order_number", "order_line_number")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("load_date").alias("load_dates"))
            .where(F.col("rows") > 1))


def duplicate_staging_lines(staging: DataFrame, columns: list) -> DataFrame:
    """Groups of staging rows equal on every input column (NULL equal to
    NULL): grouping treats NULLs as one value."""
    return (staging.groupBy(*columns)
            .agg(F.min("sales_sk").alias("first_sk"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("first_sk", "copies"))


def fact_reconcile(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Per load date: staging lines and sales against fact lines, distinct
    keys and sales, plus staged lines with no fact row.

    Both tables are shuffled once, by line key.  Facts of a key that several
    staging rows hold belong to the earliest of them.
    """
    earliest = F.row_number().over(Window.partitionBy("sales_sk").orderBy(F.asc_nulls_last("load_date"))) == 1
    stage = staging.select("sales_sk", "load_date", F.col("sales").alias("_staged"), F.lit(1).alias("_line"), earliest.alias("_first"))
    keys = fact.groupBy("sales_sk").agg(F.count(F.lit(1)).alias("_n"), F.sum("sales").alias("_sales"))
    lines = stage.join(keys, "sales_sk", "full")
    owner = F.coalesce("_first", F.lit(True))  # a fact without a staging row has no load date
    return lines.groupBy("load_date").agg(
        F.count("_line").alias("staging_rows"), money_sum("_staged").alias("staging_sales"),
        F.coalesce(F.sum(F.when(owner, F.col("_n"))), F.lit(0)).alias("fact_rows"),
        F.count(F.when(owner, F.col("_n"))).alias("fact_keys"),
        money_sum(F.when(owner, F.col("_sales"))).alias("fact_sales"),
        F.count_if(F.col("_line").isNotNull() & F.col("_n").isNull()).alias("missing"))


def sums_by_key(fact: DataFrame, *by: str) -> DataFrame:
    """Sales, quantity and lines per order month, customer key and status key, and per ``by``."""
    return fact.groupBy(*by, (F.col("order_date_fk") / 100).cast("int").alias("order_month"), "customer_fk", "status_fk").agg(
        F.sum("sales").cast(TOTAL_MONEY).alias("sales"), F.sum("quantity_ordered").alias("quantity"), F.count(F.lit(1)).alias("lines"))


def sums_by_name(sums: DataFrame, dim_customers: DataFrame, dim_status: DataFrame) -> DataFrame:
    """The sums of ``sums_by_key`` added up per order month, customer country and status.

    A missing key or dimension row gives NULL.
    """
    countries = dim_customers.select(F.col("customer_pk").alias("customer_fk"), F.rtrim("country").alias("country"))
    statuses = dim_status.select(F.col("status_pk").alias("status_fk"), F.rtrim("status").alias("status"))
    named = sums.join(countries, "customer_fk", "left").join(statuses, "status_fk", "left")
    month = F.col("order_month")
    return named.groupBy((month / 100).cast("int").alias("year"), (month % 100).alias("month"), "country", "status").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL_MONEY).alias("sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"), F.sum("lines").alias("lines"))


def sales_by_month_country_status(fact: DataFrame, dim_customers: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Sales, quantity and lines per order month, customer country and status.

    Facts are summed per month and key before the lookups, so hot customers
    do not weigh on the joins.
    """
    return sums_by_name(sums_by_key(fact), dim_customers, dim_status)


def versions_per_day(history: DataFrame, days: DataFrame) -> DataFrame:
    """(load_date, opened, closed) for each of ``days``, from a merged type 2 history."""
    opened = history.select(F.col("loaded_on").alias("load_date"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = history.select(F.col("closed_on").alias("load_date"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    changes = opened.unionByName(closed).groupBy("load_date").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    return days.join(changes, "load_date", "left").select(
        "load_date", F.coalesce("opened", F.lit(0)).cast("long").alias("opened"), F.coalesce("closed", F.lit(0)).cast("long").alias("closed"))


def sales_then_and_now(staging: DataFrame) -> DataFrame:
    """Sales per city as each line was delivered and by its customer's latest known city.

    Lines are summed per customer and place first.  Customers without a known
    city, and lines without a customer, keep their own place.
    """
    place = F.struct(F.rtrim("country").alias("country"), F.rtrim("city").alias("city"))
    known = F.col("country").isNotNull() & F.col("city").isNotNull()
    sums = staging.groupBy("customer_id", place.alias("then")).agg(
        F.sum("sales").alias("sales"), F.max(F.when(known, F.struct("load_date", "sales_sk"))).alias("seen"))
    latest = (sums.where("customer_id is not null and seen is not null").groupBy("customer_id")
              .agg(F.max_by("then", "seen").alias("now")))
    placed = sums.join(latest, "customer_id", "left").select("then", F.coalesce("now", "then").alias("now"), "sales")
    sides = placed.select(F.explode(F.array(
        F.struct(F.col("then").alias("place"), F.col("sales").alias("then"), F.lit(None).alias("now")),
        F.struct(F.col("now").alias("place"), F.lit(None).alias("then"), F.col("sales").alias("now")))).alias("side")).select("side.*")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_MONEY)
    return (sides.groupBy("place.country", "place.city").agg(total("then").alias("sales_then"), total("now").alias("sales_now")))


def quarantine_summary(failing: DataFrame) -> DataFrame:
    """Quarantined lines (``extract.validate``) per load date, file and failing field."""
    return failing.groupBy("load_date", "file_name", "field").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"))
