import datetime as dt
import decimal
import os
import tempfile

import pytest

from starhouse.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="starhouse-tests-")
    session = build_session("local[4]", app_name="starhouse-tests", shuffle_partitions=8, extra={
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "starhouse.work.dir": f"{work}/work",
    })
    session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    session.conf.set("starhouse.work.dir", f"{work}/work")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


def tables(scale):
    return f"{DATA_DIR}/{scale}"


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((0, v) if v is not None else (1, 0) for v in r))


def duckdb_rows(sql, tables_dir):
    import duckdb
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql, tables_dir):
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
