"""Reading the raw tables.

Each table is one parquet dataset ``<tables_dir>/<name>.parquet``. Readers return lazy
DataFrames; Catalyst pushes column selection and filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table. Timestamps without a zone are read as UTC wall-clock time."""
    use_utc(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    ntz = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).match_events``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
