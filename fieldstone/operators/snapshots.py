"""Named snapshots of tables with a retention period, and restores checked against a manifest.

A snapshot copies each table in full with a distributed write, then writes its manifest (row
count, creation and expiry time, and a content checksum per table) last, so a snapshot without
a manifest is unusable. A restore refuses an expired snapshot or a copy whose row count or
checksum does not match, and writes nothing then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.operators.dedup import row_text
from fieldstone.session import store_path
from fieldstone.sources.store import quote, replace_table

UTC = dt.timezone.utc
MANIFEST_SCHEMA = "table_name string, row_count bigint, created_at timestamp, expires_at timestamp, checksum string, path string"


class SnapshotError(RuntimeError):
    """A snapshot cannot be restored: missing, expired or not matching its manifest."""


def snapshot_path(spark: SparkSession, name: str) -> str:
    return store_path(spark, "snapshots", name)


def content_checksum(df: DataFrame) -> str:
    """Order-independent digest of a table: row count and sum of 64-bit row hashes (maps as sorted entries)."""
    cols = [F.array_sort(F.map_entries(F.col(f"`{f.name}`"))) if f.dataType.typeName() == "map"
            else F.col(f"`{f.name}`") for f in df.schema.fields]
    row = df.select(F.xxhash64(row_text(*cols)).cast("decimal(38,0)").alias("h")).agg(F.count(F.lit(1)), F.sum("h")).first()
    return f"{row[0]}:{row[1]}"


def snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], name: str,
             retention: dt.timedelta = dt.timedelta(days=7), now: dt.datetime | None = None) -> DataFrame:
    """Copy ``tables`` into snapshot ``name``; returns the manifest rows."""
    created = (now or dt.datetime.now(UTC)).astimezone(UTC)
    base, stamp = snapshot_path(spark, name), created.strftime("%Y%m%dT%H%M%S%f")
    entries = []
    for table_name, df in tables.items():
        path = f"{base}/data/{stamp}/{table_name}"
        df.write.mode("errorifexists").parquet(path)
        copy = spark.read.parquet(path)
        entries.append((table_name, copy.count(), created, created + retention, content_checksum(copy), path))
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{base}/manifests")
    return manifest(spark, name)


def manifest(spark: SparkSession, name: str) -> DataFrame:
    """What snapshot ``name`` holds: a row per table, as of when it was last made."""
    return _newest(spark, name).drop("path")


def _newest(spark: SparkSession, name: str) -> DataFrame:
    """The newest manifest, with the tables' paths. Only manifests are read to find it; no data files are listed."""
    try:
        every = spark.read.schema(MANIFEST_SCHEMA).json(f"{snapshot_path(spark, name)}/manifests")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SnapshotError(f"snapshot {name} not found") from error
    newest = every.agg(F.max("created_at")).first()[0]
    return every.where(F.col("created_at") == F.lit(newest))


def restore(spark: SparkSession, name: str, table: str, destination: str, now: dt.datetime | None = None,
            space: str = "default") -> DataFrame:
    """Restore ``table`` of snapshot ``name`` as table ``destination``; returns the restored rows."""
    moment = (now or dt.datetime.now(UTC)).astimezone(UTC)
    entry = (_newest(spark, name).where(F.col("table_name") == table)
             .select("row_count", "checksum", "path", (F.col("expires_at") <= F.lit(moment)).alias("expired"),
                     F.col("expires_at").cast("string").alias("expires")).first())
    if entry is None:
        raise SnapshotError(f"snapshot {name} holds no table {table}")
    if entry["expired"]:
        raise SnapshotError(f"snapshot {name} expired at {entry['expires']}")
    copy = spark.read.parquet(entry["path"])
    if copy.count() != entry["row_count"] or content_checksum(copy) != entry["checksum"]:
        raise SnapshotError(f"snapshot {name}: copy of {table} does not match its manifest")
    return replace_table(spark, copy, destination, space)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog table; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
