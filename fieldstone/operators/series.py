"""Metric time series: counter deltas, bucketed rates, sustained runs and incidents.

Semantics:

* Buckets are ``[start, start + period)`` aligned to the Unix epoch.
* For a cumulative counter, each point after the first has a delta: the rise since the previous
  point, or the new value itself when the value dropped (a counter reset). The delta belongs to
  the bucket holding its point. A bucket's rate is the sum of its deltas over the period.
* A run is a maximal stretch of breaching buckets exactly one period apart. It fires at the end
  of its ``ceil(duration / period)``-th bucket.
* An incident opens when a run fires and stays open across later breaching buckets separated by
  gaps shorter than ``auto_close``. It closes at the end of the first later bucket that does not
  breach ('recovered'), or ``auto_close`` after the end of its last bucket when no bucket follows
  within that time ('no_data').

Scale. Points are only sorted within their own bucket; a series' buckets then pass their last value
on to the next one. The steps for rates, runs and incidents therefore work on one row per series and
bucket, never on all points of a series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def bucket_start(ts: str | Column, period_seconds: int) -> Column:
    """Start of the epoch-aligned bucket holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    size = period_seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(t) / size) * size)


def _seconds(c: Column) -> Column:
    return F.unix_micros(c) / MICROS


def _rise(value: Column, before: Column) -> Column:
    """The rise of a counter since ``before``; after a reset, the new value. NULL without an earlier value."""
    return F.when(value < before, value).otherwise(value - before)


def align_rate(points: DataFrame, keys: Sequence[str], period_seconds: int = 60, ts: str = "ts",
               value: str = "value", kind: str = "cumulative") -> DataFrame:
    """Per-second rate per series and bucket; buckets without a delta have no row.

    ``points`` must hold one row per (keys, ts). ``kind='gauge'`` averages the values in each bucket instead.
    """
    keys = list(keys)
    points = points.where(F.col(value).isNotNull()).withColumn("bucket_start", bucket_start(ts, period_seconds))
    if kind == "gauge":
        return points.groupBy(*keys, "bucket_start").agg(F.avg(value).alias("rate"))
    in_bucket = Window.partitionBy(*keys, "bucket_start").orderBy(ts)
    buckets = (points.withColumn("_rise", _rise(F.col(value), F.lag(value).over(in_bucket)))
               .groupBy(*keys, "bucket_start")
               .agg(F.sum("_rise").alias("_inside"), F.min_by(value, ts).alias("_first"), F.max_by(value, ts).alias("_last")))
    entering = _rise(F.col("_first"), F.lag("_last").over(Window.partitionBy(*keys).orderBy("bucket_start")))
    return (buckets.withColumn("_entering", entering).where("_inside is not null or _entering is not null")
            .select(*keys, "bucket_start", ((F.coalesce("_inside", F.lit(0)) + F.coalesce("_entering", F.lit(0)))
                                            / F.lit(float(period_seconds))).alias("rate")))


def _bucket_frame(rates: DataFrame, keys: Sequence[str], threshold: float, period_seconds: int) -> DataFrame:
    """Rate rows with breach flag and the neighbouring buckets of the same series."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("bucket_start")
    period = F.expr(f"INTERVAL {period_seconds} SECONDS")
    return (rates.withColumn("breach", F.col("rate") > F.lit(threshold))
            .withColumn("bucket_end", F.col("bucket_start") + period)
            .withColumn("prev_end", F.lag("bucket_end").over(w))
            .withColumn("prev_breach", F.lag("breach").over(w))
            .withColumn("next_start", F.lead("bucket_start").over(w))
            .withColumn("next_end", F.lead("bucket_end").over(w)))


def sustained_runs(rates: DataFrame, keys: Sequence[str], threshold: float, duration_seconds: int,
                   period_seconds: int = 60) -> DataFrame:
    """Maximal runs of breaching buckets at least ``ceil(duration / period)`` long.

    Columns: keys, run_start, run_end, buckets, fires_at.
    """
    keys = list(keys)
    needed = math.ceil(duration_seconds / period_seconds)
    frame = _bucket_frame(rates, keys, threshold, period_seconds).where(F.col("breach"))
    starts = ~F.coalesce(F.col("prev_breach") & (F.col("prev_end") == F.col("bucket_start")), F.lit(False))
    # Gaps and islands over breaching buckets only: a run's buckets share start index minus rank.
    w = Window.partitionBy(*keys).orderBy("bucket_start")
    frame = frame.withColumn("_run", F.sum(starts.cast("int")).over(w))
    runs = (frame.groupBy(*keys, "_run")
            .agg(F.min("bucket_start").alias("run_start"), F.max("bucket_end").alias("run_end"),
                 F.count(F.lit(1)).alias("buckets"))
            .where(F.col("buckets") >= needed))
    fires = F.col("run_start") + F.expr(f"INTERVAL {needed * period_seconds} SECONDS")
    return runs.select(*keys, "run_start", "run_end", F.col("buckets").cast("bigint"), fires.alias("fires_at"))


def breach_buckets(runs: DataFrame, keys: Sequence[str], period_seconds: int = 60) -> DataFrame:
    """(keys, bucket_start) for every bucket a series is in breach: from its run's firing bucket on."""
    step = F.expr(f"INTERVAL {period_seconds} SECONDS")
    return runs.select(*keys, F.explode(F.sequence(F.col("fires_at") - step, F.col("run_end") - step, step))
                       .alias("bucket_start"))


def evaluate_policy(conditions: dict[str, DataFrame], keys: Sequence[str], trigger_count: int = 1,
                    combiner: str = "OR") -> DataFrame:
    """Buckets in which the policy fires. Each condition frame holds (keys, bucket_start) in breach.

    A condition fires when at least ``trigger_count`` series are in breach; conditions combine by
    OR (any) or AND (all). Columns: bucket_start, breaching_series.
    """
    per_condition = None
    for name, frame in conditions.items():
        counted = (frame.groupBy("bucket_start")
                   .agg(F.countDistinct(*keys).alias("breaching_series"))
                   .withColumn("condition", F.lit(name)))
        per_condition = counted if per_condition is None else per_condition.unionByName(counted)
    fired = per_condition.withColumn("fires", F.col("breaching_series") >= trigger_count)
    combine = F.bool_or("fires") if combiner == "OR" else F.bool_and("fires")
    return (fired.groupBy("bucket_start")
            .agg(combine.alias("_fires"), F.count(F.lit(1)).alias("_conditions"),
                 F.max(F.when(F.col("fires"), F.col("breaching_series"))).alias("breaching_series"))
            .where(F.col("_fires") & ((F.lit(combiner == "OR")) | (F.col("_conditions") == len(conditions))))
            .select("bucket_start", F.col("breaching_series").cast("bigint")))


def incidents(rates: DataFrame, keys: Sequence[str], threshold: float, duration_seconds: int,
              auto_close_seconds: int, period_seconds: int = 60) -> DataFrame:
    """One row per incident: keys, opened_at, closed_at, close_reason."""
    keys = list(keys)
    needed = math.ceil(duration_seconds / period_seconds)
    frame = _bucket_frame(rates, keys, threshold, period_seconds)
    w = Window.partitionBy(*keys).orderBy("bucket_start")
    gap = F.unix_micros(F.col("bucket_start")) - F.unix_micros(F.col("prev_end"))
    chain_start = F.col("breach") & ~F.coalesce(F.col("prev_breach") & (gap < auto_close_seconds * MICROS), F.lit(False))
    run_start = F.col("breach") & ~F.coalesce(F.col("prev_breach") & (gap == 0), F.lit(False))
    frame = (frame.withColumn("_chain", F.sum(chain_start.cast("int")).over(w))
             .withColumn("_run", F.sum(run_start.cast("int")).over(w))
             .where(F.col("breach")))
    runs = (frame.groupBy(*keys, "_chain", "_run")
            .agg(F.min("bucket_start").alias("_run_start"), F.count(F.lit(1)).alias("_len"),
                 F.max("bucket_start").alias("_last_start"),
                 F.max_by("next_start", "bucket_start").alias("_next_start"),
                 F.max_by("next_end", "bucket_start").alias("_next_end"),
                 F.max("bucket_end").alias("_end")))
    fires = F.when(F.col("_len") >= needed,
                   F.col("_run_start") + F.expr(f"INTERVAL {needed * period_seconds} SECONDS"))
    chains = (runs.groupBy(*keys, "_chain")
              .agg(F.min(fires).alias("opened_at"),
                   F.max_by("_next_start", "_last_start").alias("_next_start"),
                   F.max_by("_next_end", "_last_start").alias("_next_end"),
                   F.max("_end").alias("_end"))
              .where(F.col("opened_at").isNotNull()))
    deadline = F.col("_end") + F.expr(f"INTERVAL {auto_close_seconds} SECONDS")
    recovered = F.col("_next_start").isNotNull() & (F.col("_next_start") < deadline)
    return chains.select(*keys, "opened_at",
                         F.when(recovered, F.col("_next_end")).otherwise(deadline).alias("closed_at"),
                         F.when(recovered, F.lit("recovered")).otherwise(F.lit("no_data")).alias("close_reason"))
