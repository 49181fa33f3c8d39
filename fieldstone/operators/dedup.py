"""Removing resent rows.

The feeds resend rows as exact copies. Two cases:

* A table whose copies share an id (``match_events.id``, ``log_entries.insert_id``): keep one
  row per id. This shuffles on the id, which spreads evenly even when another key is hot.
* A table with no id (``web_sessions``): "rows repeated in full count once". Shuffling whole
  rows (nested hit arrays included) to compare them is the expensive part at scale, so the
  row is reduced to a 128-bit digest (two independently seeded 64-bit xxHash values over its JSON
  text, which tells NULLs, empty arrays and microseconds apart) and only the digest plus the columns a query needs cross the
  shuffle. Two different rows share a digest with probability about n^2 / 2^129 (below 1e-14 for
  a trillion rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("_row_digest_a", "_row_digest_b")
_SEED_SALT = "fieldstone-row-digest"


def row_text(*columns: Column) -> Column:
    """The columns' values as JSON, NULLs included and timestamps to the microsecond."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                          "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of the whole row, under different seeds."""
    text = row_text(*(F.col(f"`{c}`") for c in df.columns))
    return [F.xxhash64(text).alias(DIGEST_COLUMNS[0]),
            F.xxhash64(F.lit(_SEED_SALT), text).alias(DIGEST_COLUMNS[1])]


def distinct_rows(df: DataFrame, keep: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per distinct full row of ``df``, projected to ``keep`` (default: all columns).

    With ``keep`` given, only those columns and the digest are shuffled.
    """
    if keep is None:
        return df.dropDuplicates()
    projected = df.select(*keep, *row_digest(df))
    return projected.dropDuplicates(list(DIGEST_COLUMNS)).drop(*DIGEST_COLUMNS)
