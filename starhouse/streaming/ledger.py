"""Exactly-once micro-batch outputs.

A micro-batch may run again after a failure, with the same batch id and the
same input.  Each attempt writes under its own folder and the batch is
committed by a ledger record written after its outputs; a batch already in
the ledger is skipped, and readers use committed attempts only.  Nothing is
deleted, so a stopped attempt just leaves an unreferenced folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.session import path_exists

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
    T.StructField("seq", T.LongType()),
])


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict:
        """``{batch_id: attempt}``; one small record per micro-batch."""
        if not path_exists(self.spark, f"{self.root}/_ledger"):
            return {}
        rows = self.spark.read.schema(LEDGER_SCHEMA).json(f"{self.root}/_ledger/*").collect()
        out = {}
        for r in sorted(rows, key=lambda r: r.seq):
            out[r.batch_id] = r.attempt
        return out

    def new_attempt(self, batch_id: int) -> str:
        return f"{batch_id:08d}-{uuid.uuid4().hex[:10]}"

    def path(self, table: str, attempt: str) -> str:
        """Folder of one attempt's rows of ``table`` (an ``attempt`` partition)."""
        return f"{self.root}/tables/{table}/attempt={attempt}"

    def commit(self, batch_id: int, attempt: str) -> None:
        seq = time.time_ns()
        (self.spark.createDataFrame([(batch_id, attempt, seq)], LEDGER_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_ledger/{batch_id:08d}-{seq}"))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All committed rows of ``table``: one scan pruned to committed attempts."""
        attempts = list(self.committed().values())
        if not attempts or not path_exists(self.spark, f"{self.root}/tables/{table}"):
            return self.spark.createDataFrame([], schema)
        full = T.StructType(list(schema.fields) + [T.StructField("attempt", T.StringType())])
        df = self.spark.read.schema(full).parquet(f"{self.root}/tables/{table}")
        return df.where(F.col("attempt").isin(*attempts)).select(*schema.names)
