"""Table shapes and fixed values of the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# End date that marks an open (current) version in type 2 history.
OPEN_END = _dt.date(9999, 12, 31)
OPEN_END_TEXT = "9999-12-31"

# Label stored in the customer dimension for an empty territory.
NOT_SPECIFIED = "not specified"

# The 18 text fields of an extract line, in file order, with the staging
# column each one loads into (the extract maps to staging by position).
EXTRACT_FIELDS = [
    "orderdate", "shipdate", "ordernumber", "orderlinenumber", "productcode",
    "productline", "msrp", "customerid", "customername", "city", "country",
    "territory", "contactlastname", "contactfirstname", "quantityordered",
    "priceeach", "sales", "status",
]
STAGING_FIELDS = [
    "order_date", "ship_date", "order_number", "order_line_number", "product_code",
    "product_line", "suggested_retail_price", "customer_id", "customer_name", "city",
    "country", "territory", "contact_lastname", "contact_firstname", "quantity_ordered",
    "price_each", "sales", "status",
]
FIELD_TO_COLUMN = dict(zip(EXTRACT_FIELDS, STAGING_FIELDS))

# Staging column kinds; text columns carry their width in UTF-8 bytes.
DATE_COLUMNS = ["order_date", "ship_date"]
INT_COLUMNS = ["order_number", "order_line_number", "suggested_retail_price",
               "customer_id", "quantity_ordered"]
MONEY_COLUMNS = ["price_each", "sales"]
TEXT_WIDTHS = {
    "product_code": 10, "product_line": 50, "customer_name": 100, "city": 50,
    "country": 50, "territory": 50, "contact_lastname": 50, "contact_firstname": 50,
    "status": 20,
}

MONEY = T.DecimalType(10, 2)
TOTAL_MONEY = T.DecimalType(20, 2)

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.IntegerType()),
     T.StructField("load_date", T.DateType()),
     T.StructField("received_at", T.TimestampNTZType())]
    + [T.StructField(f, T.StringType()) for f in EXTRACT_FIELDS]
)

_STAGING_TYPES = {
    "order_date": T.DateType(), "ship_date": T.DateType(),
    "order_number": T.IntegerType(), "order_line_number": T.IntegerType(),
    "product_code": T.StringType(), "product_line": T.StringType(),
    "suggested_retail_price": T.IntegerType(), "customer_id": T.IntegerType(),
    "customer_name": T.StringType(), "city": T.StringType(), "country": T.StringType(),
    "territory": T.StringType(), "contact_lastname": T.StringType(),
    "contact_firstname": T.StringType(), "quantity_ordered": T.IntegerType(),
    "price_each": MONEY, "sales": MONEY, "status": T.StringType(),
}

STAGING_SCHEMA = T.StructType(
    [T.StructField("sales_sk", T.LongType()), T.StructField("load_date", T.DateType())]
    + [T.StructField(c, _STAGING_TYPES[c]) for c in STAGING_FIELDS]
)


class DimensionSpec:
    """How a type 2 dimension is keyed and what it tracks."""

    def __init__(self, name, pk, business_key, tracked, text_columns):
        self.name = name
        self.pk = pk
        self.business_key = business_key
        self.tracked = list(tracked)          # every attribute of a version, key first
        self.text_columns = list(text_columns)

    @property
    def columns(self):
        return [self.pk] + self.tracked + ["start_date", "end_date", "is_current"]


PRODUCTS = DimensionSpec(
    "dim_products", "product_pk", "product_code",
    ["product_code", "product_line", "suggested_retail_price", "price_each"],
    ["product_code", "product_line"],
)

CUSTOMERS = DimensionSpec(
    "dim_customers", "customer_pk", "customer_id",
    ["customer_id", "customer_name", "city", "country", "territory",
     "contact_lastname", "contact_firstname"],
    ["customer_name", "city", "country", "territory", "contact_lastname",
     "contact_firstname"],
)

DIM_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_pk", T.LongType()), T.StructField("product_code", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("suggested_retail_price", T.IntegerType()),
    T.StructField("price_each", MONEY), T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()), T.StructField("is_current", T.BooleanType()),
])

DIM_CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_pk", T.LongType()), T.StructField("customer_id", T.IntegerType()),
    T.StructField("customer_name", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("territory", T.StringType()),
    T.StructField("contact_lastname", T.StringType()),
    T.StructField("contact_firstname", T.StringType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])

DIM_STATUS_SCHEMA = T.StructType([
    T.StructField("status_pk", T.LongType()), T.StructField("status", T.StringType()),
])

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_pk", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("day_of_week", T.IntegerType()), T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_year", T.IntegerType()), T.StructField("week_of_year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()), T.StructField("is_weekday", T.BooleanType()),
])

FACT_COLUMNS = [
    "sales_sk", "order_date_fk", "ship_date_fk", "order_number_dd", "order_line_number_dd",
    "customer_fk", "product_fk", "status_fk", "quantity_ordered", "sales",
]

FACT_SCHEMA = T.StructType([
    T.StructField("sales_sk", T.LongType()), T.StructField("order_date_fk", T.IntegerType()),
    T.StructField("ship_date_fk", T.IntegerType()),
    T.StructField("order_number_dd", T.IntegerType()),
    T.StructField("order_line_number_dd", T.IntegerType()),
    T.StructField("customer_fk", T.LongType()), T.StructField("product_fk", T.LongType()),
    T.StructField("status_fk", T.LongType()), T.StructField("quantity_ordered", T.IntegerType()),
    T.StructField("sales", MONEY),
])

TABLE_SCHEMAS = {
    "staging_sales": STAGING_SCHEMA,
    "dim_products": DIM_PRODUCTS_SCHEMA,
    "dim_customers": DIM_CUSTOMERS_SCHEMA,
    "dim_status": DIM_STATUS_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "fact_sales": FACT_SCHEMA,
    "sales_extract": EXTRACT_SCHEMA,
}

# The calendar a new warehouse starts with (367 days); loads widen it.
INITIAL_CALENDAR = (_dt.date(2022, 1, 1), _dt.date(2023, 1, 2))

# Calendar bounds the facts are keyed against unless a caller passes others.
DEFAULT_CALENDAR_START = _dt.date(2020, 1, 1)
DEFAULT_CALENDAR_END = _dt.date(2024, 12, 31)
