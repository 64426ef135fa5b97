"""Fact lookups: staged order lines resolved to dimension keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.functions.dates import date_key, date_key_within
from starhouse.functions.text import default_blank
from starhouse.operators.audits import surviving_customer_keys
from starhouse.operators.dimensions import clean_member
from starhouse.operators.keys import broadcast_if_small, sorted_side
from starhouse.schemas import CUSTOMERS, DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, PRODUCTS, DimensionSpec


def line_member(spec: DimensionSpec, territory_default: bool) -> list:
    """The staged line's member tuple as compared with dimension rows."""
    cols = []
    for c in spec.tracked:
        col = F.col(c)
        if c in spec.text_columns:
            col = F.rtrim(col)
            if territory_default and c == "territory":
                col = default_blank(col)
        cols.append(col.alias("_m_" + c))
    return cols


def lookup_dates(lines: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Order and ship date keys.  The calendar is every day of [start, end],
    so the lookup is a range test on the line itself; no join, no shuffle."""
    if start is None:
        return lines.withColumns({"order_date_fk": date_key(F.col("order_date")),
                                  "ship_date_fk": date_key(F.col("ship_date"))})
    return lines.withColumns({"order_date_fk": date_key_within(F.col("order_date"), start, end),
                              "ship_date_fk": date_key_within(F.col("ship_date"), start, end)})


def lookup_member(lines: DataFrame, dim: DataFrame, spec: DimensionSpec, fk: str,
                  territory_default: bool = True) -> DataFrame:
    """Left lookup of ``fk`` on every tracked column (text ignoring trailing
    blanks, NULL matching nothing).  Several matching rows give one line each.

    The join keys are plain columns, so the planner hash-partitions or (when
    adaptive execution measures the dimension side as small) broadcasts
    them; adaptive skew handling splits the partition of a hot member and that
    of the lines holding a NULL.
    """
    keyed = lines.select("*", *line_member(spec, territory_default))
    member_cols = ["_m_" + c for c in spec.tracked]
    dim_side = dim.select(F.col(spec.pk).alias(fk), *[(F.rtrim(c) if c in spec.text_columns else F.col(c)).alias("_d_" + c)
                          for c in spec.tracked])
    cond = [keyed["_m_" + c] == dim_side["_d_" + c] for c in spec.tracked]
    joined = keyed.join(dim_side, cond, "left")
    return joined.drop(*member_cols, *["_d_" + c for c in spec.tracked])


def disjoint_versions(dim_customers: DataFrame) -> DataFrame:
    """(member, customer_pk, since, until): periods of a customer that never overlap.

    Stored versions may overlap.  In each period between two neighbouring
    start or end dates, the version with the latest start, then the largest
    key, counts.
    """
    versions = dim_customers.where("customer_id is not null and start_date < end_date").select(
        F.col("customer_id").alias("member"), "customer_pk", "start_date", "end_date")
    turns = versions.select("member", F.explode(F.array("start_date", "end_date")).alias("since")).distinct()
    periods = turns.withColumn("until", F.lead("since").over(Window.partitionBy("member").orderBy("since")))
    return (periods.join(versions, "member").where("start_date <= since and since < end_date")
            .groupBy("member", "since", "until").agg(F.max(F.struct("start_date", "customer_pk")).alias("_best"))
            .select("member", F.col("_best.customer_pk").alias("customer_pk"), "since", "until"))


def point_in_time_customers(staging: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The customer version valid on each line's order date (start <= d < end,
    any flag); the latest start, then the largest key, wins.

    Overlaps are resolved among the versions, so a line meets at most one
    period.  No step follows the join, which lets adaptive execution split
    the partition of a hot customer or of the lines without one.
    """
    lines = staging.select("sales_sk", "customer_id", "order_date")
    periods = disjoint_versions(dim_customers)
    valid = ((lines["customer_id"] == periods["member"]) & (periods["since"] <= lines["order_date"])
             & (lines["order_date"] < periods["until"]))
    return lines.join(periods, valid, "left").select("sales_sk", F.col("customer_pk").cast("long").alias("customer_fk"))


def lookup_status(lines: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Left lookup of ``status_fk``; the status list is broadcast after its
    size is checked."""
    stored = dim_status.where(F.col("status").isNotNull()).select(
        F.col("status_pk").alias("status_fk"), F.rtrim("status").alias("_d_status"))
    stored = broadcast_if_small(stored)
    joined = lines.join(stored, F.rtrim(lines["status"]) == stored["_d_status"], "left")
    return joined.drop("_d_status")


def build_facts(staging: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                dim_status: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END,
                current_only: bool = False, keep=()) -> DataFrame:
    """Fact rows: date keys, then product, customer and status lookups.

    With ``current_only`` only current versions are looked up, so a line
    cannot fan out over history.  Members are joined on digests of their
    tuples, so that the joins shuffle no texts.
    """
    if current_only:
        dim_products = dim_products.where(F.col("is_current"))
        dim_customers = dim_customers.where(F.col("is_current"))
    lines = staging.select("sales_sk", "order_date", "ship_date", "order_number",
                           "order_line_number", *PRODUCTS.tracked,
                           *[c for c in CUSTOMERS.tracked], "quantity_ordered", "sales", "status",
                           *keep)
    lines = lookup_dates(lines, start, end)
    lines = _with_member_digests(lines)
    for dim, spec, fk in ((dim_products, PRODUCTS, "product_fk"), (dim_customers, CUSTOMERS, "customer_fk")):
        members = dim.select(spec.pk, *clean_member(spec, territory_default=False))
        side = members.withColumns(_digests(spec.tracked, "_d")).select(F.col(spec.pk).alias(fk), "_d_a", "_d_b")
        lines = lines.join(side, [lines[f"_m_{fk}_{x}"] == side["_d_" + x] for x in "ab"], "left").drop("_d_a", "_d_b", f"_m_{fk}_a", f"_m_{fk}_b")
    lines = lookup_status(lines, dim_status)
    return fact_projection(lines, keep)


def fact_projection(lines: DataFrame, keep=()) -> DataFrame:
    """Keys and measures in fact column order; order and line numbers are
    kept as degenerate dimensions and ``sales`` is copied, not recomputed."""
    return lines.select(
        *keep,
        F.col("sales_sk").cast("long"), F.col("order_date_fk").cast("int"),
        F.col("ship_date_fk").cast("int"),
        F.col("order_number").alias("order_number_dd"),
        F.col("order_line_number").alias("order_line_number_dd"),
        F.col("customer_fk").cast("long"), F.col("product_fk").cast("long"),
        F.col("status_fk").cast("long"), "quantity_ordered", "sales",
    )


def facts_from_members(lines: DataFrame, product_keys: DataFrame, customer_keys: DataFrame,
                       dim_status: DataFrame, keep=("load_date",)) -> DataFrame:
    """Fact rows of daily loads: each line takes the keys its own day's merge
    made current (``members`` of the type 2 merges), joined on the day and
    digests of the cleaned tuple; statuses are looked up in the status list
    first, so that the joins shuffle no texts."""
    lines = lookup_status(staging_lines(lines, keep), dim_status)
    lines = lookup_dates(lines, None, None)
    lines = _with_member_digests(lines)
    for keys, spec, fk in ((product_keys, PRODUCTS, "product_fk"), (customer_keys, CUSTOMERS, "customer_fk")):
        lines = _join_members(lines, keys, spec, fk)
    return fact_projection(lines, keep)


def staging_lines(staging: DataFrame, keep=()) -> DataFrame:
    return staging.select("sales_sk", "order_date", "ship_date", "order_number", "order_line_number",
                          *PRODUCTS.tracked, *CUSTOMERS.tracked, "quantity_ordered", "sales",
                          "status", *[c for c in keep if c not in ("load_date",)],
                          *(["load_date"] if "load_date" in keep else []))


def _with_member_digests(lines: DataFrame) -> DataFrame:
    """The lines with digests of their product and customer tuples, as compared with dimension rows."""
    for spec, fk, territory_default in ((PRODUCTS, "product_fk", False), (CUSTOMERS, "customer_fk", True)):
        lines = lines.select("*", *line_member(spec, territory_default))
        lines = lines.withColumns(_digests(["_m_" + c for c in spec.tracked], "_m_" + fk)).drop(*["_m_" + c for c in spec.tracked])
    return lines


def _digests(columns: list, name: str) -> dict:
    """Two columns with 128 bits that stand for the values of ``columns``; NULL if one of these is."""
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return {name + "_a": F.when(known, F.xxhash64(*columns)), name + "_b": F.when(known, F.xxhash64(F.lit(1), *columns))}


def _join_members(lines: DataFrame, keys: DataFrame, spec: DimensionSpec, fk: str) -> DataFrame:
    """Left lookup of ``fk`` by day and by the digests of the line's tuple."""
    side = keys.withColumns(_digests(spec.tracked, "_d")).select(F.col("load_date").alias("_d_day"), F.col(spec.pk).alias(fk), "_d_a", "_d_b")
    cond = [lines["load_date"] == side["_d_day"]] + [lines[f"_m_{fk}_{x}"] == side["_d_" + x] for x in "ab"]
    return lines.join(sorted_side(side), cond, "left").drop("_d_day", "_d_a", "_d_b", f"_m_{fk}_a", f"_m_{fk}_b")


def repair_facts(fact: DataFrame, staging: DataFrame, customers: DataFrame, products: DataFrame, statuses: DataFrame) -> DataFrame:
    """Stored facts without fan-out copies, with keys that the repaired dimensions hold.

    Customer keys move to the versions that remain when the customer history is
    repaired; keys that no dimension row has become NULL.  Of rows that then differ in the product key alone,
    one stays: one whose product is that of the staged line if there is any,
    and of several the one with the largest key.
    """
    known = [(surviving_customer_keys(customers), "customer_fk", "customer_pk", "survivor"),
             (products.select("product_pk", F.rtrim("product_code").alias("_code")), "product_fk", "product_pk", "product_pk"),
             (statuses.select("status_pk"), "status_fk", "status_pk", "status_pk")]
    rows = fact
    for dim, fk, pk, key in known:
        rows = rows.join(broadcast_if_small(dim), F.col(fk) == F.col(pk), "left").withColumn(fk, F.col(key)).drop(pk, "survivor")
    lines = staging.select("sales_sk", F.rtrim("product_code").alias("_staged"))
    rows = rows.join(lines, "sales_sk", "left").withColumn("_right", F.coalesce(F.col("_code") == F.col("_staged"), F.lit(False)))
    best = F.max(F.struct("_right", "product_fk"))["product_fk"]
    return (rows.groupBy(*[c for c in fact.columns if c != "product_fk"]).agg(best.alias("product_fk"))
            .select(*fact.columns))
