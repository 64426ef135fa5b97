"""Read the warehouse tables kept as one Parquet data set per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared column order.

    Columns are selected by name, so the scan only reads what later steps
    use (Catalyst prunes the rest) and filters push down into Parquet.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[f.name for f in schema.fields if f.name in df.columns])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).staging_sales``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
