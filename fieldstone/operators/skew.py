"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_join(left: DataFrame, right: DataFrame, key: str, spread: str, shares: int = 1000) -> DataFrame:
    """Inner join on ``key`` in which no task gets much more than one ``shares``-th of the rows of ``left``.

    A key with more rows than that is split by a hash of the column ``spread``, and its rows of
    ``right`` are repeated for each part. Adaptive execution splits partitions by the bytes that they
    read; this also bounds tasks whose few bytes meet very many rows on the other side.
    """
    total = left.count()
    counts = left.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") * shares > total)
    # Fewer than ``shares`` keys can each hold more than that share of the rows.
    hot = F.broadcast(counts.select(key, F.ceil(F.col("_rows") * shares / F.lit(max(total, 1))).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("_parts")
    repeated = right.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(repeated, [key, "_part"]).drop("_part")
