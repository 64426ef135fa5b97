"""Warehouse folders with completion markers.

Parquet folders cannot be updated in place, so every run of a load writes
into a fresh folder ``<root>/runs/<run>/<table>`` and a day becomes visible
only when its marker is written, after all of its outputs.  Markers are
one-row records appended under ``<root>/_markers``; the newest record of a
day says whether the day is committed and which run holds it.  Re-running a
day withdraws its marker first and commits a new run; outputs of a stopped
run are never referenced.  Nothing is deleted.  One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.session import list_folder, path_exists, work_dir
from starhouse.sources.tables import read_table

MARKER_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("seq", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("run", T.StringType()), T.StructField("info", T.StringType()),
])


class Store:
    """A warehouse root holding runs and markers, over given base tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, base_dir: str | None = None):
        self.spark = spark
        self.root = (root or work_dir(spark)).rstrip("/")
        self.base_dir = base_dir

    # -- runs ------------------------------------------------------------------------
    def new_run(self) -> str:
        return f"{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"

    def path(self, run: str, table: str) -> str:
        return f"{self.root}/runs/{run}/{table}"

    # -- markers ---------------------------------------------------------------------
    def _markers(self, zone: str, records, kind: str = "marker") -> None:
        """Append marker records in one write (one file, any number of days)."""
        seq = time.time_ns()
        rows = [(zone, _to_date(day), seq + i, action, run, json.dumps(info or {}, default=str))
                for i, (day, action, run, info) in enumerate(records)]
        if not rows:
            return
        (self.spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1).write.mode("errorifexists")
         .json(f"{self.root}/_markers/{zone}/{seq}-{uuid.uuid4().hex[:6]}-{kind}"))

    def commit(self, zone: str, day, run: str, info: dict | None = None) -> None:
        self._markers(zone, [(day, "commit", run, info)])

    def commit_days(self, zone: str, days, run: str, infos: dict | None = None) -> None:
        """Commit several days of one run; records are in date order."""
        days = sorted(_to_date(d) for d in days)
        self._markers(zone, [(d, "commit", run, (infos or {}).get(d)) for d in days])

    def commit_snapshot(self, zone: str, run: str) -> None:
        """Let ``run`` hold every committed day, at one stroke; the days keep their details."""
        self._markers(zone, [(d, "commit", run, info) for d, (_, info) in sorted(self.committed(zone).items())], "snapshot")

    def marker_folders(self, zone: str) -> list[str]:
        """The markers that count: the last snapshot and all that came after it."""
        folder = f"{self.root}/_markers/{zone}"
        if not path_exists(self.spark, folder):
            return []
        names = list_folder(self.spark, folder)
        last = max((i for i, name in enumerate(names) if name.endswith("-snapshot")), default=0)
        return [f"{folder}/{name}" for name in names[last:]]

    def withdraw(self, zone: str, day) -> None:
        self._markers(zone, [(day, "withdraw", None, None)])

    def withdraw_days(self, zone: str, days) -> None:
        self._markers(zone, [(d, "withdraw", None, None) for d in sorted(_to_date(x) for x in days)])

    def committed(self, zone: str) -> dict:
        """``{day: (run, info)}`` of committed days (newest record wins).

        Marker records are metadata, one per load of a day, so collecting
        them is bounded by the number of loads, not by table rows.  A marker
        that cannot be read is an error: it must not make days vanish.
        """
        folders = self.marker_folders(zone)
        if not folders:
            return {}
        rows = self.spark.read.schema(MARKER_SCHEMA).json(folders).collect()
        latest = {}
        for r in rows:
            if r.day not in latest or r.seq > latest[r.day].seq:
                latest[r.day] = r
        return {d: (r.run, json.loads(r.info or "{}")) for d, r in latest.items() if r.action == "commit"}

    # -- reads -----------------------------------------------------------------------
    def base(self, table: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, table)

    def read_days(self, zone: str, table: str, days: dict, schema: T.StructType) -> DataFrame:
        """Rows of ``table`` for the given ``{day: run}``, with ``load_date``.

        Days of one run are read in one scan with partition pruning.  A run
        whose folder is missing is an error.
        """
        by_run = {}
        for day, run in days.items():
            by_run.setdefault(run, []).append(day)
        parts = []
        for run, run_days in by_run.items():
            df = self.spark.read.schema(schema).parquet(self.path(run, table))
            parts.append(df.where(F.col("load_date").isin(*[_to_date(d) for d in run_days])))
        empty = self.spark.createDataFrame([], schema)
        out = empty
        for p in parts:
            out = out.unionByName(p)
        return out


def _to_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
