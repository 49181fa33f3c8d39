"""The soccer geometry as SQL functions, for analyses written in Spark SQL.

``register_functions(spark)`` creates session-scoped SQL functions. They are SQL expressions, not
Python UDFs, so Catalyst inlines them into the calling query and they run inside whole-stage
code generation like any built-in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fieldstone.functions.soccer import GOAL_WIDTH, GOAL_X, GOAL_Y, X_SCALE, Y_SCALE

_DX = f"(({GOAL_X} - x) * {X_SCALE[0]} / {X_SCALE[1]})"
_DY = f"(({GOAL_Y} - y) * {Y_SCALE[0]} / {Y_SCALE[1]})"
_NUM = f"({GOAL_WIDTH} * {_DX})"
_DEN = f"({_DX} * {_DX} + {_DY} * {_DY} - {GOAL_WIDTH} * {GOAL_WIDTH} / 4)"

FUNCTIONS = {
    "shot_distance": f"(x DOUBLE, y DOUBLE) RETURNS DOUBLE RETURN sqrt({_DX} * {_DX} + {_DY} * {_DY})",
    "shot_angle": (f"(x DOUBLE, y DOUBLE) RETURNS DOUBLE RETURN "
                   f"CASE WHEN {_NUM} = 0 AND {_DEN} = 0 THEN NULL ELSE degrees(atan2({_NUM}, {_DEN})) END"),
    "match_minute": ("(period STRING, seconds DOUBLE) RETURNS BIGINT RETURN "
                     "CAST(CASE period WHEN '1H' THEN 0 WHEN '2H' THEN 45 WHEN 'E1' THEN 90 WHEN 'E2' THEN 105 "
                     "ELSE 120 END + ceil(seconds / 60) AS BIGINT)"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)
