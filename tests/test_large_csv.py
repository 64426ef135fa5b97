"""CSV files read in many small blocks."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from starhouse.plans import history_file
from starhouse.schemas import EXTRACT_FIELDS
from starhouse.sources.large_csv import OpenQuote, read_records
from tests.conftest import tables


@pytest.fixture
def small_blocks(spark):
    held = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", held)


def made_up(rng, rows):
    parts = ["a", "é", '"', ",", "\n", "\n\n", " ", "word", ""]
    return [["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) or "x" for _ in range(3)] for _ in range(rows)]


def written(rows, end):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_equal_a_csv_reader(spark, tmp_path, small_blocks, end):
    rng = random.Random(4)
    rows = made_up(rng, 400) + [["long", "line\n" * 900, "value"]] + made_up(rng, 200)  # one value spans many blocks
    (tmp_path / "a.csv").write_bytes(written(rows, end).encode())
    (tmp_path / "b.csv").write_bytes(written(rows[:7], end).encode()[:-len(end)])
    records = read_records(spark, str(tmp_path))
    blocks = spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions()
    assert blocks > 20
    got = {(r.file_path[-5:], r.record_no): r.record for r in records.collect()}
    for name, want in (("a.csv", rows), ("b.csv", rows[:7])):
        assert [next(csv.reader(io.StringIO(got.pop((name, i + 1)), newline=""))) for i in range(len(want))] == want
    assert not got


def test_a_file_that_ends_inside_quotes_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"c,d\n')
    with pytest.raises(OpenQuote):
        read_records(spark, str(tmp_path))


def test_history_is_staged_and_failing_records_are_kept_apart(spark, tmp_path, small_blocks):
    # order lines made up for this test
    good = ["2025-01-02", "", "1", "1", "P1", "Cars", "10", "7", "Toys\nLtd, \"Ulm\"", "Ulm", "Germany", "", "A", "B", "2", "1.50", "3.00", "Shipped"]
    rows = [EXTRACT_FIELDS, good, good[:-1], [*good, "more"], good, ["x", *good[1:]], good]
    (tmp_path / "h.csv").write_text(written(rows, "\n") + "\n")
    root = str(tmp_path / "warehouse")
    staged = history_file.load_history_file(spark, tables("sf0.001"), str(tmp_path / "h.csv"), "2025-01-03", root)
    top = spark.read.parquet(tables("sf0.001") + "/staging_sales.parquet").agg(F.max("sales_sk")).first()[0]
    got = staged.collect()
    assert len({r.sales_sk for r in got}) == 3 and min(r.sales_sk for r in got) > top
    assert {(r.customer_name, str(r.sales), r.ship_date, r.status) for r in got} == {('Toys\nLtd, "Ulm"', "3.00", None, "Shipped")}
    failed = spark.read.parquet(f"{root}/runs/*/quarantine").collect()
    assert sorted((r.line_no, r.field) for r in failed) == [(3, "status"), (4, "status"), (6, "orderdate")]


def test_finished_records_are_not_shuffled_again(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"x\ny"\n2,z\n')
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the file were large
    try:
        plan = read_records(spark, str(tmp_path / "a.csv"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
