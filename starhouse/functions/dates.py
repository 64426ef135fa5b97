"""Calendar arithmetic: date keys, weekday numbering, the calendar dimension."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# year-month-day with a four-digit year and one- or two-digit month and day
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def as_date(value) -> Column:
    """A date literal from a ``date`` or ``'yyyy-mm-dd'`` text."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def to_pydate(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_key(d: Column) -> Column:
    """Integer yyyymmdd key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def is_weekday(d: Column) -> Column:
    """False on Saturday and Sunday."""
    return ~F.dayofweek(d).isin(1, 7)


def key_year(key: Column) -> Column:
    return F.floor(key / 10000).cast("int")


def key_month(key: Column) -> Column:
    return (F.floor(key / 100) % 100).cast("int")


def key_quarter(key: Column) -> Column:
    return F.floor((key_month(key) + 2) / 3).cast("int")


def parse_ymd(text: Column) -> Column:
    """A real calendar date written year-month-day, else NULL.

    Month and day may have one or two digits; blanks or other text fail.
    """
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def date_key_within(d: Column, start, end) -> Column:
    """yyyymmdd key when ``d`` lies in [start, end], NULL otherwise."""
    return F.when(d.between(as_date(start), as_date(end)), date_key(d)).cast("int")


def calendar_rows(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with the calendar columns.

    The row count is the number of days in the range, known before the job
    runs, so the result is small enough to broadcast into fact lookups.
    """
    start, end = to_pydate(start), to_pydate(end)
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError(f"empty calendar range {start} .. {end}")
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return calendar_columns(spark.range(0, days, numPartitions=1).select(d.alias("date")))


def calendar_columns(dates: DataFrame) -> DataFrame:
    """The calendar dimension columns for a frame with one ``date`` column."""
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_pk"),
        d.alias("date"),
        day_of_week(d).alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        is_weekday(d).alias("is_weekday"),
    )
