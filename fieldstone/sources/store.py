"""Stored tables.

Every write goes to a fresh version folder under the store (``<store>/tables/<space>/<name>/v=<run>``)
and the catalog table (an external parquet table) is then pointed at it. Replacing a table never
deletes the files of earlier runs, a reader of the old version is never disturbed, and a rerun
after a stop replaces the table instead of doubling it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldstone.session import store_path


def run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def version_path(spark: SparkSession, space: str, name: str) -> str:
    return store_path(spark, "tables", space, name, f"v={run_id()}")


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register(spark: SparkSession, name: str, path: str, ddl: str | None = None) -> None:
    """Point catalog table ``name`` at the parquet folder ``path`` (dropping only the catalog entry)."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    columns = f"({ddl}) " if ddl else ""
    spark.sql(f"CREATE TABLE {quote(name)} {columns}USING parquet LOCATION '{path}'")


def replace_table(spark: SparkSession, df: DataFrame, name: str, space: str = "default", order_by: Sequence[str] = (),
                  row_group_bytes: int = 16 << 20) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows.

    With ``order_by``, files and their row groups hold ranges of those columns, so that a filter on the
    first of them skips all others by their statistics.
    """
    path = version_path(spark, space, name)
    writer = df.orderBy(*order_by).write.option("parquet.block.size", row_group_bytes) if order_by else df.write
    writer.mode("errorifexists").parquet(path)
    register(spark, name, path)
    return spark.table(quote(name))
