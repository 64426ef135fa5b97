"""Key, NULL, foreign-key and history audits, each returning its violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.functions.dates import as_date, date_key, to_pydate
from starhouse.operators.keys import sorted_side
from starhouse.schemas import (CUSTOMERS, DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START,
                               OPEN_END, PRODUCTS)


class AuditFailed(RuntimeError):
    """A required column holds NULLs and the load was not told to skip the check."""


class LinesLost(RuntimeError):
    """A load has lost or multiplied lines between two of its stages."""


class NullGuard:
    """Counts the NULLs in required columns while a table is written.

    ``watch`` the rows, write them, then ``check`` before any marker names the
    written folder.
    """

    def __init__(self, table: str, columns: list):
        self.table, self.columns = table, columns
        self.seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self.seen, *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in self.columns])

    def check(self, skip: bool = False) -> None:
        """Fail if the written rows had NULLs, unless ``skip``."""
        bad = {c: n for c, n in self.seen.get.items() if n}
        if bad and not skip:
            raise AuditFailed(f"required columns of {self.table} hold NULLs: {bad}")


def audit_unique(tables: dict) -> DataFrame:
    """Key values held by more than one row, per ``{table_name: (df, key)}``.

    NULL keys are not reported.  Counting is a partial aggregation, so a
    repeated key never gathers its rows in one place.
    """
    parts = []
    for name, (df, key) in tables.items():
        parts.append(df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"), "key_value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def audit_not_null(tables: dict) -> DataFrame:
    """NULL counts per ``{table_name: (df, [columns])}``; one pass per table,
    zero counts included."""
    parts = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"))
            for c in cols])).alias("_c"))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "_c.column_name", "_c.nulls"))
    return reduce(DataFrame.unionByName, parts)


def require_not_null(report: DataFrame, skip: bool = False) -> DataFrame:
    """Fail when the NULL report holds a non-zero count, unless ``skip``."""
    if not skip:
        bad = report.where(F.col("nulls") > 0).collect()  # at most one row per checked column
        if bad:
            listed = ", ".join(f"{r.table_name}.{r.column_name}={r.nulls}" for r in bad)
            raise AuditFailed(f"required columns hold NULLs: {listed}")
    return report


def account_for_lines(landed: DataFrame, quarantine: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of the lines of each delivered file, counted from the stored tables.

    ``landed`` counts its lines, ``repeats`` those beyond the first among equal
    ones, and the others count the rows that each later stage stored.
    ``staged`` needs the file names.  Lines landed with a mark ``repeated`` are not compared again.
    """
    per_file = ["load_date", "file_name"]
    if "repeated" in landed.columns:
        equal = landed.select(*per_file, F.lit(1).alias("n"), F.col("repeated").cast("int").alias("more"))
    else:
        # a mark for NULL keeps it apart from empty text and from its neighbours
        values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in landed.columns]
        equal = (landed.groupBy(*per_file, F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b"))
                 .agg(F.count(F.lit(1)).alias("n"))).withColumn("more", F.col("n") - 1)
    lines_of = fact.groupBy("sales_sk").agg(F.count(F.lit(1)).alias("facts"), F.sum("sales").alias("sales"))
    counts = {"landed": F.sum("n"), "repeats": F.sum("more"), "quarantined": F.count(F.lit(1)), "staged": F.count(F.lit(1)),
              "facts": F.sum("facts"), "sales": F.sum("sales")}

    def counted(df, *names):
        return df.groupBy(*per_file).agg(*[(counts[c] if c in names else F.lit(None)).cast(
            "decimal(20,2)" if c == "sales" else "long").alias(c) for c in counts])

    stages = [counted(equal, "landed", "repeats"), counted(quarantine, "quarantined"),
              counted(staged.select("sales_sk", *per_file).join(sorted_side(lines_of), "sales_sk", "left"), "staged", "facts", "sales")]
    totals = reduce(DataFrame.unionByName, stages).groupBy(*per_file).agg(*[F.sum(c).alias(c) for c in counts])
    return totals.select(*per_file, *[F.coalesce(c, F.lit(0)).cast("decimal(20,2)" if c == "sales" else "long").alias(c) for c in counts])


def require_all_lines(account: DataFrame) -> None:
    """Fail unless every landed line is a repeat, in quarantine or in staging, and every staged line is one fact."""
    bad = account.where("landed <> repeats + quarantined + staged or facts <> staged").orderBy("load_date", "file_name").first()
    if bad:
        raise LinesLost(f"lines were lost or multiplied, first in {bad.file_name} of {bad.load_date}: {bad.asDict()}")


NOT_NULL_COLUMNS = {
    "dim_products": PRODUCTS.columns,
    "dim_customers": CUSTOMERS.columns,
    "dim_status": ["status_pk"],
    "staging_sales": ["product_code", "product_line", "suggested_retail_price", "price_each",
                      "customer_id", "customer_name", "city", "country", "territory",
                      "contact_lastname", "contact_firstname"],
}


def calendar_keys(spark, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    start, end = to_pydate(start), to_pydate(end)
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days, numPartitions=1).select(date_key(d).alias("pk"))


def audit_foreign_keys(fact: DataFrame, relations: dict) -> DataFrame:
    """Per fact column: NULL keys, orphan rows and distinct orphan keys.

    ``relations`` maps the fact column to a one-column frame of parent keys.
    The fact is read once: its key columns are unpivoted into (column, key)
    pairs and counted per pair with map-side combining, so the parent
    lookup sees one row per distinct key and relation, not one per fact row.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("fk_column"), F.col(c).cast("long").alias("_k")) for c in relations]))
    per_key = (fact.select(pairs.alias("_p")).select("_p.fk_column", "_p._k")
               .groupBy("fk_column", "_k").agg(F.count(F.lit(1)).alias("_n")))
    parents = reduce(DataFrame.unionByName, [
        p.select(F.lit(c).alias("fk_column"), F.col(p.columns[0]).cast("long").alias("_k"))
        for c, p in relations.items()])
    parents = parents.where(F.col("_k").isNotNull()).distinct().withColumn("_known", F.lit(True))
    keyed = per_key.join(parents, ["fk_column", "_k"], "left")
    orphan = F.col("_k").isNotNull() & F.col("_known").isNull()
    counts = keyed.groupBy("fk_column").agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_keys"))
    names = fact.sparkSession.createDataFrame([(c,) for c in relations], "fk_column string")
    out = names.join(counts, "fk_column", "left")
    return out.select("fk_column", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("null_rows", "orphan_rows", "orphan_keys")])


def _open(c="end_date"):
    return F.col(c) == as_date(OPEN_END)


def audit_customer_history(dim: DataFrame) -> DataFrame:
    """Customers whose history breaks the type 2 rules.

    Overlapping pairs are counted with a sweep over start and end events of
    one customer instead of pairing its rows: a row overlaps every earlier
    starting row that has not ended by its start.
    """
    rows = dim.select("customer_id", "customer_pk", "start_date", "end_date", "is_current")
    per_customer = rows.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(F.col("is_current") != _open()).alias("flag_mismatch"),
        F.count_if(F.col("end_date") <= F.col("start_date")).alias("bad_intervals"))
    spans = rows.where(F.col("end_date") > F.col("start_date"))
    # events: an end at t sorts before a start at t (half-open intervals)
    events = (spans.select("customer_id", F.col("start_date").alias("t"), F.lit(1).alias("_kind"),
                           F.col("customer_pk").alias("_pk"))
              .unionByName(spans.select("customer_id", F.col("end_date").alias("t"),
                                        F.lit(0).alias("_kind"), F.col("customer_pk").alias("_pk"))))
    w = (Window.partitionBy("customer_id").orderBy("t", "_kind", "_pk")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = events.withColumns({
        "_started": F.sum(F.col("_kind")).over(w),
        "_ended": F.sum(1 - F.col("_kind")).over(w),
    })
    overlaps = (events.where(F.col("_kind") == 1)
                .groupBy("customer_id")
                .agg(F.sum(F.col("_started") - 1 - F.col("_ended")).cast("long").alias("overlaps")))
    out = per_customer.join(overlaps, "customer_id", "left").select(
        "customer_id", F.col("current_rows").cast("long"), F.col("flag_mismatch").cast("long"),
        F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps"),
        F.col("bad_intervals").cast("long"))
    return out.where((F.col("current_rows") > 1) | (F.col("flag_mismatch") > 0)
                     | (F.col("overlaps") > 0) | (F.col("bad_intervals") > 0))


def audit_product_history(dim: DataFrame) -> DataFrame:
    out = dim.groupBy(*PRODUCTS.tracked).agg(
        F.count_if(F.col("is_current")).cast("long").alias("current_rows"),
        F.count_if(F.col("is_current") != _open()).cast("long").alias("flag_mismatch"),
        F.count_if(_open()).cast("long").alias("open_rows"))
    return out.where((F.col("current_rows") > 1) | (F.col("flag_mismatch") > 0))


CHANGE_COLUMNS = ["customer_name", "city", "country", "territory", "contact_lastname",
                  "contact_firstname"]


def _change_log(dim: DataFrame, key: str, pk: str, columns: list) -> DataFrame:
    """One row per column that differs between consecutive versions of a key; values as text."""
    w = Window.partitionBy(key).orderBy("start_date", pk)
    prev = dim.select(key, pk, "start_date", *columns, F.lag(pk).over(w).alias("old_pk"),
                      *[F.lag(c).over(w).alias("_old_" + c) for c in columns])
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_old_" + c)),
               F.struct(F.lit(c).alias("column_name"), F.col("_old_" + c).cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value")))
        for c in columns])
    exploded = (prev.where(F.col("old_pk").isNotNull())
                .select(key, F.col("start_date").alias("changed_on"), "old_pk",
                        F.col(pk).alias("new_pk"), F.explode(changes).alias("_c"))
                .where(F.col("_c").isNotNull()))
    return exploded.select(key, "changed_on", "old_pk", "new_pk", "_c.column_name", "_c.old_value", "_c.new_value")


def customer_change_log(dim: DataFrame) -> DataFrame:
    """Every attribute change between consecutive versions of a customer."""
    return _change_log(dim, "customer_id", "customer_pk", CHANGE_COLUMNS)


def product_change_log(dim: DataFrame) -> DataFrame:
    """Every line or price change between consecutive versions of a product code."""
    return _change_log(dim, "product_code", "product_pk", ["product_line", "suggested_retail_price", "price_each"])


def _repeats_version(w) -> Column:
    """Whether a customer's version has the values of the one before it."""
    return F.coalesce(reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in CHANGE_COLUMNS]), F.lit(False))


def surviving_customer_keys(dim: DataFrame) -> DataFrame:
    """(customer_pk, survivor): into which row the repair of the history collapses each row."""
    w = Window.partitionBy("customer_id").orderBy("start_date", "customer_pk")
    first = dim.select("customer_pk", "customer_id", "start_date", F.when(~_repeats_version(w), F.col("customer_pk")).alias("_first"))
    return first.select("customer_pk", F.last("_first", ignorenulls=True).over(w).alias("survivor"))


def repair_customer_history(dim: DataFrame) -> DataFrame:
    """Clean type 2 history: consecutive equal versions collapse into the
    first, each version ends where the next starts, the last is current."""
    w = Window.partitionBy("customer_id").orderBy("start_date", "customer_pk")
    kept = dim.withColumn("_same", _repeats_version(w)).where(~F.col("_same")).drop("_same")
    nxt = F.lead("start_date").over(w)
    out = kept.withColumn("_next", nxt)
    return out.select(
        "customer_pk", "customer_id", *CHANGE_COLUMNS, "start_date",
        F.coalesce(F.col("_next"), as_date(OPEN_END)).alias("end_date"),
        F.col("_next").isNull().alias("is_current"))
