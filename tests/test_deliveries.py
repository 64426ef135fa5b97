"""Delivered CSV files, warehouses built from nothing, and reports over loaded days."""

import csv
import datetime as dt
import io
import tempfile

from pyspark.sql import functions as F
from starhouse.plans import reports
from tests.conftest import tables

SMALL = tables("sf0.001")
FILE_COLUMNS = "file_id long, file_name string, load_date date, received_at timestamp_ntz, content string"
DAY = dt.date(2025, 1, 3)
# Order lines made up for these tests.
GOOD = ["2025-01-02", "", "1", "1", "P1", "Cars", "10", "7", 'Say "hi",\r\nLtd', "Ulm", "Germany", "", "A", "B", "2", "1.50", "3.00", "Shipped"]


def text(rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    csv.writer(out, lineterminator=end, quoting=quoting).writerows(rows)
    return out.getvalue()


def delivery(spark, *files):
    return spark.createDataFrame([(i, name, DAY, dt.datetime(2025, 1, 4, hour), content)
                                  for i, (name, hour, content) in enumerate(files)], FILE_COLUMNS)


def test_quarantine_summary_counts_every_failing_line(spark):
    total = reports.quarantine_summary(spark, SMALL).agg(F.sum("lines")).first()[0]
    assert total == reports.validate_extract(spark, SMALL).count() > 0
