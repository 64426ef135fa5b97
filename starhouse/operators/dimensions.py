"""Dimension members, expiry and the literal (first-load) dimension rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.functions.dates import as_date
from starhouse.functions.text import default_blank
from starhouse.operators.keys import assign_keys, max_value
from starhouse.sources.scratch import materialize
from starhouse.schemas import CUSTOMERS, OPEN_END, DimensionSpec


def clean_member(spec: DimensionSpec, prefix: str = "", territory_default: bool = True) -> list[Column]:
    """Tracked columns with trailing blanks removed from text (and, for
    customers, an empty territory read as 'not specified')."""
    out = []
    for c in spec.tracked:
        col = F.col(prefix + c)
        if c in spec.text_columns:
            col = F.rtrim(col)
            if territory_default and c == "territory":
                col = default_blank(col)
        out.append(col.alias(c))
    return out


def has_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def distinct_members(staging: DataFrame, spec: DimensionSpec, territory_default: bool = True,
                     with_lines: bool = True) -> DataFrame:
    """Distinct member tuples of the staged lines (NULL equal to NULL).

    Grouping is partial before the shuffle, so a customer holding a third of
    all lines becomes one row per task before anything moves.
    """
    members = staging.select(*clean_member(spec, territory_default=territory_default))
    if with_lines:
        return members.groupBy(*spec.tracked).agg(F.count(F.lit(1)).alias("lines"))
    return members.distinct()


def distinct_statuses(staging: DataFrame) -> DataFrame:
    return staging.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def open_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("end_date") == as_date(OPEN_END))


def current_rows(dim: DataFrame, by: str = "flag") -> DataFrame:
    """Current versions by flag or by open end date (the two can disagree)."""
    if by == "flag":
        return dim.where(F.col("is_current"))
    if by == "end_date":
        return open_rows(dim)
    raise ValueError("by must be 'flag' or 'end_date'")


def flag_disagrees() -> Column:
    return F.col("is_current") != (F.col("end_date") == as_date(OPEN_END))


def staged_keys(staging: DataFrame, key: str) -> DataFrame:
    return staging.where(F.col(key).isNotNull()).select(key).distinct()


def touched_members(dim: DataFrame, staging: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose business key is staged (each row once)."""
    return dim.join(staged_keys(staging, key), key, "left_semi").select(*dim.columns)


def max_key_per_member(dim: DataFrame, key: str, pk: str) -> DataFrame:
    return open_rows(dim).groupBy(key).agg(F.max(pk).alias("max_pk"))


def latest_open(dim: DataFrame, key: str, pk: str) -> DataFrame:
    """For each business key, its open row with the highest surrogate key.

    A window per business key holds only that member's versions.
    """
    w = Window.partitionBy(key)
    return (open_rows(dim).withColumn("_max", F.max(pk).over(w))
            .where(F.col(pk) == F.col("_max")).drop("_max"))


def expire_latest(dim: DataFrame, staging: DataFrame, spec: DimensionSpec, ignore_blanks: bool = False) -> DataFrame:
    """Clear ``is_current`` on the newest open row of every staged key,
    changed or not; the end date stays open (the literal update rule).
    Text keys compare exactly, or without trailing blanks if ``ignore_blanks``."""
    key, pk = spec.business_key, spec.pk
    compared = (F.rtrim(key) if ignore_blanks and key in spec.text_columns else F.col(key)).alias(key)
    targets = (latest_open(dim.select(compared, pk, "end_date"), key, pk)
               .join(staged_keys(staging.select(compared), key), key, "left_semi")
               .select(F.col(pk).alias("_pk")).withColumn("_expire", F.lit(True)))
    out = dim.join(targets, dim[pk] == targets["_pk"], "left")
    return out.select(*[
        (F.when(F.col("_expire"), F.lit(False)).otherwise(F.col("is_current")).alias(c)
         if c == "is_current" else F.col(c)) for c in dim.columns])


def unmatched_members(members: DataFrame, dim: DataFrame, spec: DimensionSpec,
                      dim_territory_default: bool = True) -> DataFrame:
    """Member tuples equal to no current dimension row on every tracked column.

    Plain equality: a tuple holding a NULL matches nothing and is returned.
    Text compares ignoring trailing blanks.
    """
    current = current_rows(dim).select(*clean_member(spec, territory_default=dim_territory_default))
    current = current.distinct()
    cond = [members[c] == current[c] for c in spec.tracked]
    return members.join(current, cond, "left_anti")


def new_versions(members: DataFrame, spec: DimensionSpec, load_date, first_key: int) -> DataFrame:
    """Stamp members as open versions from ``load_date`` with keys after ``first_key``."""
    keyed = assign_keys(members.select(*spec.tracked), spec.tracked, spec.pk, first_key)
    return keyed.select(
        spec.pk, *spec.tracked,
        as_date(load_date).alias("start_date"),
        as_date(OPEN_END).alias("end_date"),
        F.lit(True).alias("is_current"),
    )


def load_literal(dim: DataFrame, staging: DataFrame, spec: DimensionSpec, load_date):
    """The literal two-step load: expire each staged key's newest open row,
    then add distinct staged tuples equal to no current row.

    Returns ``(dimension afterwards, refused tuples holding a NULL)``.
    """
    territory = spec is CUSTOMERS
    expired = materialize(expire_latest(dim, staging, spec, ignore_blanks=True))
    members = distinct_members(staging, spec, territory_default=territory, with_lines=False)
    refused = members.where(has_null(spec.tracked))
    candidates = unmatched_members(members.where(~has_null(spec.tracked)), expired, spec,
                                   dim_territory_default=territory)
    added = new_versions(candidates, spec, load_date, max_value(dim, spec.pk))
    return expired.select(*spec.columns).unionByName(added.select(*spec.columns)), refused


def load_statuses(dim_status: DataFrame, staging: DataFrame) -> DataFrame:
    """Add non-NULL staged statuses equal to no stored status (trailing blanks
    ignored, case counting); existing keys never change."""
    staged = (staging.where(F.col("status").isNotNull())
              .select(F.rtrim("status").alias("status")).distinct())
    known = dim_status.where(F.col("status").isNotNull()).select(F.rtrim("status").alias("status"))
    new = staged.join(known, "status", "left_anti")
    added = assign_keys(new, ["status"], "status_pk", max_value(dim_status, "status_pk"))
    return dim_status.select("status_pk", "status").unionByName(added.select("status_pk", "status"))


def load_statuses_by_day(dim_status: DataFrame, staging: DataFrame, day_col: str = "load_date") -> DataFrame:
    """The status list after loading the staged lines of one or more days.

    A new status gets its key on the first day it is staged, in (day, status)
    order, exactly as loading the days one after another would; ``loaded_on``
    records that day (NULL for stored rows).
    """
    staged = (staging.where(F.col("status").isNotNull())
              .select(F.col(day_col).alias("_day"), F.rtrim("status").alias("status")))
    first = staged.groupBy("status").agg(F.min("_day").alias("loaded_on"))
    known = dim_status.where(F.col("status").isNotNull()).select(F.rtrim("status").alias("status"))
    new = first.join(known, "status", "left_anti")
    added = assign_keys(new, ["loaded_on", "status"], "status_pk", max_value(dim_status, "status_pk"))
    stored = dim_status.select("status_pk", "status",
                               (F.col("loaded_on") if "loaded_on" in dim_status.columns
                                else F.lit(None).cast("date")).alias("loaded_on"))
    return stored.unionByName(added.select("status_pk", "status", "loaded_on"))


def new_statuses_not_in(staging: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Staged statuses ``NOT IN`` the dimension under three-valued logic: one
    NULL stored status makes the answer empty (planned as a null-aware anti
    join, so the stored side is not scanned once per staged row)."""
    return staging.sparkSession.sql(
        "SELECT DISTINCT rtrim(status) AS status FROM {staged} "
        "WHERE status IS NOT NULL AND rtrim(status) NOT IN (SELECT rtrim(status) FROM {stored})",
        staged=staging.select("status"), stored=dim_status.select("status"))
