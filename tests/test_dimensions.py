"""Type 2 history: the worked two-day product case and merge laws."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from starhouse.operators import dimensions
from starhouse.schemas import ( DIM_PRODUCTS_SCHEMA, OPEN_END,
                               PRODUCTS, STAGING_SCHEMA)

DAY1, DAY2 = dt.date(2023, 5, 1), dt.date(2023, 5, 2)


def staging(spark, day, products):
    rows = []
    for i, (code, price) in enumerate(products):
        row = {f.name: None for f in STAGING_SCHEMA.fields}
        row.update(sales_sk=i + 1, load_date=day, product_code=code, product_line="Line",
                   suggested_retail_price=100, price_each=Decimal(price))
        rows.append(tuple(row[f.name] for f in STAGING_SCHEMA.fields))
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def day1_dimension(spark):
    empty = spark.createDataFrame([], DIM_PRODUCTS_SCHEMA)
    dim, _ = dimensions.load_literal(empty, staging(spark, DAY1, [("A", "90.00"), ("A", "95.00"),
                                                                  ("B", "45.00"), ("C", "70.00")]),
                                     PRODUCTS, DAY1)
    return dim


def table(df):
    return sorted((r.product_pk, r.product_code, str(r.price_each), r.start_date, r.end_date, r.is_current)
                  for r in df.collect())


DAY2_LINES = [("A", "99.00"), ("B", "45.00"), ("D", "30.00")]


def test_literal_two_day_case(spark):
    dim1 = day1_dimension(spark)
    assert [r[0] for r in table(dim1)] == [1, 2, 3, 4]
    dim2, refused = dimensions.load_literal(dim1, staging(spark, DAY2, DAY2_LINES), PRODUCTS, DAY2)
    assert refused.count() == 0
    assert table(dim2) == [
        (1, "A", "90.00", DAY1, OPEN_END, True),
        (2, "A", "95.00", DAY1, OPEN_END, False),
        (3, "B", "45.00", DAY1, OPEN_END, False),
        (4, "C", "70.00", DAY1, OPEN_END, True),
        (5, "A", "99.00", DAY2, OPEN_END, True),
        (6, "B", "45.00", DAY2, OPEN_END, True),
        (7, "D", "30.00", DAY2, OPEN_END, True),
    ]


def test_status_load_ignores_trailing_blanks_and_keeps_case(spark):
    dim = spark.createDataFrame([(3, "Shipped"), (1, None)], "status_pk long, status string")
    lines = spark.createDataFrame([("Shipped ",), ("shipped",), (None,), ("Disputed",)], "status string")
    out = sorted((r.status_pk, r.status) for r in dimensions.load_statuses(dim, lines).collect()
                 if r.status is not None)
    assert out == [(3, "Shipped"), (4, "Disputed"), (5, "shipped")]
    again = dimensions.load_statuses(dimensions.load_statuses(dim, lines), lines)
    assert again.count() == 4


def test_not_in_is_blocked_by_a_null_status(spark):
    lines = spark.createDataFrame([("New",)], "status string")
    with_null = spark.createDataFrame([(1, None)], "status_pk long, status string")
    without = spark.createDataFrame([(1, "Old")], "status_pk long, status string")
    assert dimensions.new_statuses_not_in(lines, with_null).count() == 0
    assert [r.status for r in dimensions.new_statuses_not_in(lines, without).collect()] == ["New"]


def test_literal_load_ignores_trailing_blanks_of_a_stored_code(spark):
    stored, _ = dimensions.load_literal(spark.createDataFrame([], DIM_PRODUCTS_SCHEMA), staging(spark, DAY1, [("A", "90.00")]), PRODUCTS, DAY1)
    stored = stored.withColumn("product_code", F.lit("A  "))
    after, _ = dimensions.load_literal(stored, staging(spark, DAY2, [("A", "95.00")]), PRODUCTS, DAY2)
    assert [r.is_current for r in after.orderBy("product_pk").collect()] == [False, True]
