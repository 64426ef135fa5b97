"""Stream jobs equal their batch counterparts and survive restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.operators import extract
from starhouse.schemas import EXTRACT_FIELDS, EXTRACT_SCHEMA
from starhouse.streaming import extract_stream as xs


def line(file, no, day, received, customer="101", sales="10.00", **over):
    fields = {f: "1" for f in EXTRACT_FIELDS}
    fields.update(orderdate="2024-1-2", shipdate="2024-01-03", productcode="P1", productline="L",
                  customername="Shop", city="C", country="X", territory="", contactlastname="A",
                  contactfirstname="B", priceeach="5.00", sales=sales, status="Shipped",
                  customerid=customer)
    fields.update(over)
    return (file, no, day, received, *[fields[f] for f in EXTRACT_FIELDS])


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T = dt.datetime


def arrivals():
    # made up for the test: three deliveries, one delivered twice, one late
    return [
        [line("a.csv", 2, D1, T(2024, 1, 1, 6)), line("a.csv", 3, D1, T(2024, 1, 1, 6), quantityordered="x"),
         line("a.csv", 4, D1, T(2024, 1, 1, 6))],
        [line("b.csv", 2, D2, T(2024, 1, 2, 7), sales="1e3"), line("a.csv", 2, D1, T(2024, 1, 1, 6))],
        [line("a.csv", 2, D1, T(2024, 1, 5, 8)), line("c.csv", 2, D1, T(2024, 1, 4, 1))],
    ]


def write_files(spark, batches, folder):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        tmp = tempfile.mkdtemp(prefix="f-", dir="/tmp")
        spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{tmp}/d")
        part = [p for p in os.listdir(f"{tmp}/d") if p.endswith(".parquet")][0]
        target = f"{folder}/{i:04d}.parquet"
        os.link(f"{tmp}/d/{part}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def stored_texts(spark, root, table):
    """The text columns by which a stream remembers lines; those of a folder's name do not count."""
    return [name for name, kind in spark.read.parquet(f"{root}/tables/{table}").dtypes if kind == "string" and name != "attempt"]


def all_rows(spark, batches):
    return spark.createDataFrame([r for b in batches for r in b], EXTRACT_SCHEMA)


def test_stage_stream_equals_batch_staging_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src, root, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    batches = arrivals()
    write_files(spark, batches[:2], src)
    xs.stream_stage_extract(spark, src, root, ckpt).awaitTermination()
    write_files(spark, batches[2:], src + "-late")
    for name in os.listdir(src + "-late"):
        os.link(f"{src}-late/{name}", f"{src}/9{name}")
    xs.stream_stage_extract(spark, src, root, ckpt).awaitTermination()
    streamed = xs.staged_rows(spark, root).drop("sales_sk")
    batch, quarantine = extract.stage(all_rows(spark, batches), 0)
    batch = batch.drop("sales_sk").select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    keys = xs.staged_rows(spark, root).select("sales_sk")
    assert keys.distinct().count() == keys.count()
    assert sorted(r.field for r in xs.quarantined_rows(spark, root).collect()) == ["quantityordered", "sales"]
    assert stored_texts(spark, root, "seen") == []
    assert sorted(os.listdir(f"{root}/tables")) == ["quarantine", "seen", "staging_sales"]


def test_daily_totals_count_on_time_rows_once(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    write_files(spark, arrivals(), f"{base}/in")
    xs.stream_daily_totals(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt").awaitTermination()
    got = {r.load_date: (r.lines, r.files, str(r.sales), r.bad_sales)
           for r in xs.daily_totals(spark, f"{base}/out").collect()}
    # day 1 closes at midnight ending Jan 3: the Jan 4 and Jan 5 arrivals are late
    assert got == {D1: (3, 1, "30.00", 0), D2: (1, 1, "0.00", 1)}
    # the latest arrival (Jan 5 08:00) is past both days' closes
    closed = sorted(r.load_date for r in xs.closed_daily_totals(spark, f"{base}/out").collect())
    assert closed == [D1, D2]
    late = sorted((r.file_name, r.line_no) for r in xs.late_rows(spark, f"{base}/out").collect())
    assert late == [("a.csv", 2), ("c.csv", 2)]
    assert stored_texts(spark, f"{base}/out", "seen") == []
    assert sorted(os.listdir(f"{base}/out/tables")) == ["late", "partials", "seen"]


def brute_force_dedup(df, days=10):
    content = [c for c in df.columns if c != "received_at"]
    w = Window.partitionBy(*content).orderBy("received_at")
    prev = F.lag("received_at").over(w)
    gap = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))
    return df.withColumn("_keep", prev.isNull() | (gap > days * 86_400_000_000)).where("_keep").drop("_keep")


def test_dedup_stream_equals_brute_force(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rows = [
        [line("a.csv", 2, D1, T(2024, 1, 1)), line("a.csv", 2, D1, T(2024, 1, 1))],
        [line("a.csv", 2, D1, T(2024, 1, 9))],
        [line("a.csv", 2, D1, T(2024, 1, 18)), line("b.csv", 2, D1, T(2024, 1, 18))],
        [line("a.csv", 2, D1, T(2024, 1, 29)), line("b.csv", 2, D1, T(2024, 1, 28, 1))],
    ]
    write_files(spark, rows, f"{base}/in")
    xs.stream_dedup_extract(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in xs.deduplicated_rows(spark, f"{base}/out").collect())
    want = sorted(tuple(r) for r in brute_force_dedup(all_rows(spark, rows)).collect())
    assert got == want
    assert [r[3] for r in got if r[0] == "a.csv"] == [T(2024, 1, 1), T(2024, 1, 29)]
    recent = xs.recent_arrivals(xs.Ledger(spark, f"{base}/out"), T(2024, 1, 18, 7))
    assert {r.received_at for r in recent.collect()} == {T(2024, 1, 18), T(2024, 1, 29), T(2024, 1, 28, 1)}
    assert not any("received_on=2024-01-0" in name for name in recent.inputFiles())
    assert stored_texts(spark, f"{base}/out", "arrivals") == []


def test_a_late_line_that_copies_nothing_is_kept(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rows = [[line("a.csv", 2, D1, T(2024, 1, 20))], [line("b.csv", 2, D1, T(2024, 1, 25))],
            [line("c.csv", 2, D1, T(2024, 1, 3)), line("a.csv", 2, D1, T(2024, 1, 30))]]
    write_files(spark, rows, f"{base}/in")
    xs.stream_dedup_extract(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert sorted(r.file_name for r in xs.deduplicated_rows(spark, f"{base}/out").collect()) == ["a.csv", "b.csv", "c.csv"]
