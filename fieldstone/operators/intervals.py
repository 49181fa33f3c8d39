"""Joins of moments with the intervals that contain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_intervals(moments: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, start: str, end: str,
                   block_seconds: int = 900) -> DataFrame:
    """Each row of ``moments`` beside each interval of the same ``keys`` with ``start <= at < end``.

    Both sides are cut into blocks of time and meet only there, so the moments of a busy key are spread
    over tasks and compared with the few intervals of their own block. Columns of both sides follow the keys.
    """
    block = lambda t: F.floor(F.unix_micros(t) / (block_seconds * 1_000_000))
    last = F.timestamp_micros(F.unix_micros(end) - 1)
    covered = (intervals.where(F.col(start) < F.col(end))
               .withColumn("_block", F.explode(F.sequence(block(F.col(start)), block(last)))))
    met = moments.withColumn("_block", block(F.col(at))).join(covered, [*keys, "_block"])
    return met.where((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).drop("_block")
