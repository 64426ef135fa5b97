"""Text cleaning used before comparing or storing attribute values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.schemas import NOT_SPECIFIED


def default_blank(c: Column, label: str = NOT_SPECIFIED) -> Column:
    """Empty text becomes ``label``; NULL stays NULL."""
    return F.when(c == "", F.lit(label)).otherwise(c)


def blank_tokens(c: Column, tokens) -> Column:
    """A value equal to one of ``tokens`` (exactly) becomes ''."""
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(c.isin(tokens), F.lit("")).otherwise(c)
