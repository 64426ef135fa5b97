"""Calendar edges and repeatable surrogate keys."""

from starhouse.functions.dates import calendar_rows
from starhouse.operators.keys import assign_keys


def test_initial_calendar_edges(spark):
    cal = {r.date_pk: r for r in calendar_rows(spark, "2022-01-01", "2023-01-02").collect()}
    assert len(cal) == 367
    expected = {
        20220101: (6, 1, 52, 2022, False), 20220102: (0, 2, 52, 2022, False),
        20220103: (1, 3, 1, 2022, True), 20230101: (0, 1, 52, 2023, False),
        20230102: (1, 2, 1, 2023, True),
    }
    for pk, (dow, doy, week, year, weekday) in expected.items():
        r = cal[pk]
        assert (r.day_of_week, r.day_of_year, r.week_of_year, r.year, r.is_weekday) == (dow, doy, week, year, weekday)
    assert cal[20221231].quarter == 4 and cal[20220401].quarter == 2


def test_keys_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(i % 7, f"name{i:03d}" if i % 5 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string").distinct()
    results = []
    for parts in (1, 3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        keyed = assign_keys(df.repartition(parts * 2), ["a", "b"], "key", 100)
        results.append(sorted(((r.a, r.b, r.key) for r in keyed.collect()), key=lambda t: t[2]))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
    keys = [k for _, _, k in results[0]]
    assert keys == list(range(101, 101 + df.count()))
    # ascending by (a, b), NULLs first
    assert results[0] == sorted(results[0], key=lambda r: (r[0], r[1] is not None, r[1] or ""))


def test_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_keys(df, ["a"], "key", 5).count() == 0
