"""Strict conversion of extract text into the staging types.

A line is valid when every one of its 18 fields converts:

* a NULL field (a truncated line) fails; the text ``\\N`` means NULL;
* an empty non-text field is NULL;
* dates are real dates written year-month-day (one- or two-digit month/day);
* integers are base-10 with an optional leading minus and fit in 32 bits;
* money is a plain decimal with at most 8 integer digits, rounded half up to
  two places;
* text loses trailing blanks and must then fit its width in UTF-8 bytes.

Each rule is a plain column expression, so validation runs inside whole-stage
code generation instead of a Python function per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.dates import parse_ymd
from starhouse.schemas import (DATE_COLUMNS, EXTRACT_FIELDS, FIELD_TO_COLUMN, INT_COLUMNS,
                               MONEY_COLUMNS, TEXT_WIDTHS)

NULL_TOKEN = "\\N"
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
MONEY_LIMIT = 100000000  # values must stay below 10^8 (8 integer digits)


def _money(text: Column) -> Column:
    wide = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,18)"))
    rounded = F.round(wide, 2)
    return F.when(F.abs(rounded) < MONEY_LIMIT, rounded.cast("decimal(10,2)"))


def convert(raw: Column, column: str) -> tuple[Column, Column]:
    """(value, ok) for one extract field converted to staging column ``column``."""
    is_null_token = raw == NULL_TOKEN
    if column in TEXT_WIDTHS:
        trimmed = F.rtrim(raw)
        fits = F.octet_length(trimmed) <= TEXT_WIDTHS[column]
        value = F.when(~is_null_token & fits, trimmed)
        ok = raw.isNotNull() & (is_null_token | fits)
        return value, ok
    empty = is_null_token | (raw == "")
    if column in DATE_COLUMNS:
        parsed = parse_ymd(raw)
    elif column in INT_COLUMNS:
        parsed = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))
    elif column in MONEY_COLUMNS:
        parsed = _money(raw)
    else:
        raise KeyError(column)
    value = F.when(~empty, parsed)
    ok = raw.isNotNull() & (empty | parsed.isNotNull())
    return value, ok


def field_ok(field: str) -> Column:
    return convert(F.col(field), FIELD_TO_COLUMN[field])[1]


def first_failing_field() -> Column:
    """Name of the first field (in file order) that fails conversion, else NULL."""
    return F.coalesce(*[F.when(~field_ok(f), F.lit(f)) for f in EXTRACT_FIELDS])


def checked_columns() -> list[Column]:
    """Each staging column converted, plus one ``_ok_<field>`` flag per field.

    Selected together in one projection, a value and its flag share the
    parsing work, and later steps read both without converting again.
    """
    cols = []
    for f in EXTRACT_FIELDS:
        value, ok = convert(F.col(f), FIELD_TO_COLUMN[f])
        cols += [value.alias(FIELD_TO_COLUMN[f]), ok.alias("_ok_" + f)]
    return cols


def first_failing_flag() -> Column:
    """First failing field from the ``_ok_<field>`` flags of ``checked_columns``."""
    return F.coalesce(*[F.when(~F.col("_ok_" + f), F.lit(f)) for f in EXTRACT_FIELDS])
