import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fieldstone.functions.soccer import has_tag, match_minute, shot_angle, shot_distance
from fieldstone.plans import soccer


def test_penalty_ranking_order(spark, sf_mid):
    rows = soccer.penalty_success(spark, sf_mid).collect()
    assert rows, "some players take five penalties"
    rates = [(r.success_rate, r.num_attempts) for r in rows]
    assert rates == sorted(rates, reverse=True)


def test_shot_expressions_on_edge_rows(spark):
    # Made-up shots: goal mouth centre, NULL tags, NULL seconds, stoppage time.
    df = spark.createDataFrame(
        [(100, 60, None, "1H", 0.0), (0, 0, [(101,)], "2H", 60.0), (50, 50, [], "P", None), (90, 55, [(1801,), (101,)], "E2", 2760.5)],
        "x long, y long, tags array<struct<id:long>>, period string, sec double")
    out = df.select(shot_distance("x", "y").alias("d"), shot_angle("x", "y").alias("a"),
                    has_tag("tags").alias("g"), match_minute("period", "sec").alias("m")).collect()
    assert out[0].d == 0.0 and out[0].a is not None  # w*dx = 0 but the other argument is not
    assert out[0].g is False and out[2].g is False and out[1].g is True and out[3].g is True
    assert [r.m for r in out] == [0, 46, None, 105 + 47]


def test_angle_null_when_both_arguments_zero(spark):
    # dx = 0 and dy such that dy^2 = w^2 / 4: both atan2 arguments are 0.
    df = spark.createDataFrame([(100.0, 60.0 - 3.66 * 100 / 68)], "x double, y double")
    assert df.select(shot_angle("x", "y").alias("a")).first().a is None


def test_goal_model_laws(spark, sf_mid):
    scored = soccer.goal_model_training(spark, sf_mid)
    training = soccer.goal_training_set(spark, sf_mid)
    joined = scored.join(training.select("id", "shot_type"), "id")
    totals = joined.agg(F.sum("p_goal").alias("p"), F.sum(F.col("is_goal").cast("int")).alias("g")).first()
    assert abs(totals.p - totals.g) < 1e-3 * max(1, totals.g)
    per_type = joined.groupBy("shot_type").agg(F.avg("p_goal").alias("p"), F.avg(F.col("is_goal").cast("double")).alias("f"))
    for r in per_type.collect():
        assert abs(r.p - r.f) < 1e-3


def test_unlikely_goals_sorted_and_scored(spark, sf_mid):
    rows = soccer.unlikely_goals(spark, sf_mid).collect()
    probs = [r.predicted_goal_prob for r in rows]
    assert probs == sorted(probs) and all(0 < p < 1 for p in probs)
    assert all(r.shot_type != "Penalty" for r in rows)
    assert all(isinstance(r.match_date, dt.date) for r in rows)


def test_sql_functions_equal_column_functions(spark, sf_mid):
    from fieldstone.functions.sql_functions import register_functions
    from fieldstone.sources.tables import read_table
    register_functions(spark)
    read_table(spark, sf_mid, "match_events").createOrReplaceTempView("events_for_sql")
    via_sql = spark.sql("""
        SELECT id, shot_distance(positions[0].x, positions[0].y) AS d, shot_angle(positions[0].x, positions[0].y) AS a,
               match_minute(matchPeriod, eventSec) AS m
        FROM events_for_sql WHERE eventName = 'Shot' AND size(positions) > 0""")
    first = F.try_element_at("positions", F.lit(1))
    via_columns = (read_table(spark, sf_mid, "match_events").where(F.col("eventName") == "Shot")
                   .where(F.size("positions") > 0)
                   .select("id", shot_distance(first["x"], first["y"]).alias("d"), shot_angle(first["x"], first["y"]).alias("a"),
                           match_minute().alias("m")))
    via_sql, via_columns = via_sql.dropDuplicates(["id"]), via_columns.dropDuplicates(["id"])
    joined = via_sql.alias("s").join(via_columns.alias("c"), "id")
    assert joined.count() == via_columns.count() > 0
    worst = joined.select(F.max(F.abs(F.col("s.d") - F.col("c.d"))).alias("d"),
                          F.max(F.abs(F.col("s.a") - F.col("c.a"))).alias("a"),
                          F.sum((~F.col("s.m").eqNullSafe(F.col("c.m"))).cast("int")).alias("m"),
                          F.sum((F.col("s.a").isNull() != F.col("c.a").isNull()).cast("int")).alias("n")).first()
    assert worst.d < 1e-9 and worst.a < 1e-9 and worst.m == 0 and worst.n == 0


def test_threat_of_passes(spark, sf_mid):
    """Cell values by repeated passing from 0 upwards, and each player's gains summed by hand."""
    events = {e.id: e for e in spark.read.parquet(f"{sf_mid}/match_events.parquet").collect()}.values()

    def cell(place):
        x, y = (min(100, max(0, v)) for v in (place.x, place.y))
        return min(11, y * 12 // 100) * 16 + min(15, x * 16 // 100)
    shots, passes = [], []
    for e in events:
        tags = {t.id for t in e.tags or []}
        places = e.positions or []
        if e.eventName == "Pass" and len(places) > 1:
            passes.append((e.playerId, cell(places[0]), cell(places[1]), 1801 in tags))
        elif places and (e.eventName == "Shot" or (e.eventName == "Free Kick" and e.subEventName in ("Free kick shot", "Penalty"))):
            shots.append((cell(places[0]), 101 in tags))
    tries = Counter(c for c, _ in shots) + Counter(start for _, start, _, _ in passes)
    values = np.zeros(192)
    for _ in range(3000):
        after = np.zeros(192)
        np.add.at(after, [c for c, goal in shots if goal], 1)
        np.add.at(after, [a for _, a, _, good in passes if good], values[[b for _, _, b, good in passes if good]])
        after /= np.array([tries[c] or 1 for c in range(192)])
        if abs(after - values).max() < 1e-14:
            break
        values = after
    count, added = Counter(p for p, *_ in passes if p), Counter()
    for player, a, b, good in passes:
        if good and values[b] - values[a] > 1e-9:
            added[player] += values[b] - values[a]
    got = {r.playerId: (r.passes, r.threat_added) for r in soccer.player_threat(spark, sf_mid).collect()}
    assert {p: n for p, (n, _) in got.items()} == count
    assert all(abs(got[p][1] - added[p]) < 1e-6 for p in count) and max(added.values()) > 0


def test_cells_that_lead_nowhere_are_worth_nothing():
    row = lambda kind, start, reached, good, n: {"kind": kind, "start": start, "reached": reached, "good": good, "n": n}
    values = soccer.cell_values([row("pass", 0, 1, True, 5), row("pass", 1, 0, True, 5), row("pass", 2, 3, True, 1), row("pass", 2, 3, False, 1),
                                 row("shot", 3, None, True, 1), row("shot", 3, None, False, 3)])
    assert np.allclose(values[:5], [0, 0, 0.125, 0.25, 0])
