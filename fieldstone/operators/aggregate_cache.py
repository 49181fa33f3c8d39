"""Stored aggregates that are rebuilt only when stale.

Each build is written to its own version folder, and its manifest (build time and trigger value)
is written after the data, so a reader never sees a half-written copy. A request reuses the
newest copy when the trigger value (for example ``MAX(id)`` of the fact table) is unchanged and
the copy is younger than ``max_age``; otherwise it builds, stores and serves a fresh one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.session import store_path

UTC = dt.timezone.utc


def _manifests(spark: SparkSession, root: str, now: dt.datetime | None = None):
    """Manifest rows; with ``now``, each carries its age in microseconds (computed in Spark, in UTC)."""
    try:
        df = spark.read.schema("version string, built_at timestamp, trigger string").json(root + "/_manifests")
        if now is not None:
            df = df.withColumn("age_us", F.unix_micros(F.lit(now)) - F.unix_micros("built_at"))
        return df.collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def refresh_aggregate(spark: SparkSession, name: str, build: Callable[[], DataFrame], trigger,
                      max_age: dt.timedelta, now: dt.datetime | None = None) -> DataFrame:
    """Serve the stored aggregate ``name``, rebuilding it with ``build()`` when stale."""
    now = now or dt.datetime.now(UTC)
    if now.tzinfo is None:
        now = now.replace(tzinfo=UTC)
    root = store_path(spark, "aggregates", name)
    latest = min(_manifests(spark, root, now), key=lambda r: (r["age_us"], r["version"]), default=None)
    if latest is not None:
        max_age_us = int(max_age.total_seconds() * 1_000_000)
        if latest["trigger"] == str(trigger) and 0 <= latest["age_us"] < max_age_us:
            return spark.read.parquet(f"{root}/v={latest['version']}")
    version = now.strftime("%Y%m%dT%H%M%S%f")
    build().write.mode("overwrite").parquet(f"{root}/v={version}")
    manifest = spark.createDataFrame([(version, now, str(trigger))], "version string, built_at timestamp, trigger string")
    manifest.coalesce(1).write.mode("append").json(root + "/_manifests")
    return spark.read.parquet(f"{root}/v={version}")
