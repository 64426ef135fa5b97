"""Staging conversion rules on hand-made dirty values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starhouse.functions.convert import convert
from starhouse.functions.dates import parse_ymd


def run(spark, column, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    value, ok = convert(F.col("raw"), column)
    return [(r.value, r.ok) for r in df.select(value.alias("value"), ok.alias("ok")).collect()]


def test_dates(spark):
    got = run(spark, "order_date", ["2022-1-5", "2024-03-05", "2022-02-30", "2024-13-01",
                                    "31/12/2024", "", "\\N", None, " 2024-01-01", "yesterday"])
    assert got == [(dt.date(2022, 1, 5), True), (dt.date(2024, 3, 5), True), (None, False),
                   (None, False), (None, False), (None, True), (None, True), (None, False),
                   (None, False), (None, False)]


def test_integers(spark):
    got = run(spark, "quantity_ordered", ["30", "-4", "007", "30.0", "x", "1e3", " 12", "+5",
                                          "2147483647", "2147483648", "C-1001", "", "NULL"])
    assert got == [(30, True), (-4, True), (7, True), (None, False), (None, False), (None, False),
                   (None, False), (None, False), (2147483647, True), (None, False), (None, False),
                   (None, True), (None, False)]


def test_money(spark):
    got = run(spark, "price_each", ["1.005", "12,50", "100000000.00", "99999999.99", "30.0",
                                    "-2.5", "1e3", "", "N/A"])
    assert got == [(Decimal("1.01"), True), (None, False), (None, False),
                   (Decimal("99999999.99"), True), (Decimal("30.00"), True),
                   (Decimal("-2.50"), True), (None, False), (None, True), (None, False)]


def test_text_widths_count_bytes_after_trailing_blanks(spark):
    # made up for the test: six accented letters are twelve UTF-8 bytes
    got = run(spark, "product_code", ["P0000001  ", "éééééé", "P000000001X", "", "\\N", None, "NA"])
    assert got == [("P0000001", True), (None, False), (None, False), ("", True), (None, True),
                   (None, False), ("NA", True)]


@pytest.mark.parametrize("text,expected", [("2024-3-5", dt.date(2024, 3, 5)), ("2024-02-29", dt.date(2024, 2, 29)),
                                           ("2023-02-29", None), ("24-03-05", None)])
def test_parse_ymd(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_ymd(F.col("t"))).first()[0] == expected
