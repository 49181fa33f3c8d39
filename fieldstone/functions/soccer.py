"""Column expressions for the soccer event feed.

Pitch coordinates run 0-100 on both axes; the goal centre is at (100, 60) in feed units and
the default scale factors turn units into metres on a 105 x 68 pitch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldstone.functions.common import col

GOAL_TAG = 101          # tag id marking a goal
GOAL_X, GOAL_Y = 100, 60
X_SCALE = (105, 100)    # (numerator, denominator): feed units to metres along the pitch
Y_SCALE = (68, 100)     # (numerator, denominator): feed units to metres across the pitch
ACCURATE_TAG = 1801     # tag id marking a successful pass
GOAL_WIDTH = 7.32       # metres between the posts

# Minutes elapsed before each match period starts; any other period starts at 120.
PERIOD_OFFSETS = {"1H": 0, "2H": 45, "E1": 90, "E2": 105}
OTHER_PERIOD_OFFSET = 120


def has_tag(tags: str | Column = "tags", tag_id: int = GOAL_TAG) -> Column:
    """True when the tag array holds ``tag_id``; NULL or empty arrays give False."""
    return F.coalesce(F.exists(col(tags), lambda t: t["id"] == F.lit(tag_id)), F.lit(False))


def position(positions: str | Column = "positions", n: int = 1) -> Column:
    """The n-th (1-based) position struct, NULL when the array is NULL or shorter."""
    return F.try_element_at(col(positions), F.lit(n))


def goal_offsets(x: str | Column, y: str | Column, x_scale=X_SCALE, y_scale=Y_SCALE,
                 goal=(GOAL_X, GOAL_Y)) -> tuple[Column, Column]:
    """Scaled offsets (dx, dy) from a point to the goal centre; scale = (numerator, denominator)."""
    dx = (F.lit(goal[0]) - col(x)) * F.lit(x_scale[0]) / F.lit(x_scale[1])
    dy = (F.lit(goal[1]) - col(y)) * F.lit(y_scale[0]) / F.lit(y_scale[1])
    return dx.cast("double"), dy.cast("double")


def shot_distance(x: str | Column, y: str | Column, x_scale=X_SCALE, y_scale=Y_SCALE,
                  goal=(GOAL_X, GOAL_Y)) -> Column:
    """Euclidean distance to the goal centre after scaling."""
    dx, dy = goal_offsets(x, y, x_scale, y_scale, goal)
    return F.sqrt(F.pow(dx, 2) + F.pow(dy, 2))


def shot_angle(x: str | Column, y: str | Column, x_scale=X_SCALE, y_scale=Y_SCALE,
               goal=(GOAL_X, GOAL_Y), width: float = GOAL_WIDTH) -> Column:
    """Degrees of goal mouth seen from the point: ``degrees(atan2(w*dx, dx^2 + dy^2 - w^2/4))``.

    NULL when both arguments of atan2 are 0, where the angle is undefined.
    """
    dx, dy = goal_offsets(x, y, x_scale, y_scale, goal)
    num = F.lit(width) * dx
    den = F.pow(dx, 2) + F.pow(dy, 2) - F.lit(width * width / 4.0)
    return F.when((num == 0) & (den == 0), F.lit(None).cast("double")).otherwise(F.degrees(F.atan2(num, den)))


def match_minute(period: str | Column = "matchPeriod", seconds: str | Column = "eventSec") -> Column:
    """Period offset plus ``ceil(seconds / 60)``; NULL when seconds is NULL."""
    p = col(period)
    offset = F.lit(OTHER_PERIOD_OFFSET)
    for name, minutes in reversed(list(PERIOD_OFFSETS.items())):
        offset = F.when(p == name, F.lit(minutes)).otherwise(offset)
    return (offset.cast("bigint") + F.ceil(col(seconds) / 60.0)).cast("bigint")


def pitch_cell(place: Column, columns: int = 16, rows: int = 12) -> Column:
    """The number of the pitch cell that holds a position, counted along rows; positions off the pitch belong to its edge."""
    part = lambda v, n: F.least(F.lit(n - 1), F.floor(F.greatest(F.lit(0), F.least(F.lit(100), v)) * n / 100))
    inside = part(place["y"], rows) * columns + part(place["x"], columns)
    return F.when(place["x"].isNotNull() & place["y"].isNotNull(), inside).cast("int")


def player_name(first: str | Column = "firstName", last: str | Column = "lastName") -> Column:
    """``first || ' ' || last``; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))
