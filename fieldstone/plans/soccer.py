"""Soccer event analyses: penalties, shot geometry and an expected-goals model.

The event feed resends events as exact copies, so every analysis keeps one row per event id.
Filters on event names run first and reach the parquet scan; the id de-duplication then
shuffles only shot rows, already narrowed to the columns the analysis needs. Per-team and
per-band summaries aggregate at (match, team) before meeting the match and competition
dimensions, so joins see one row per group rather than one per shot.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.functions.common import model_quality, safe_divide
from fieldstone.functions.soccer import (ACCURATE_TAG, has_tag, match_minute, pitch_cell, player_name, position,
                                         shot_angle, shot_distance)
from fieldstone.functions.sql_functions import register_functions
from fieldstone.operators import models
from fieldstone.session import checkpoint_dir
from fieldstone.sources.store import replace_table
from fieldstone.sources.tables import Tables

WORLD_CUP = "World Cup"
GOAL_MODEL = "goal_model"


def _shot_filter() -> F.Column:
    # Plain predicate (no coalesce) so it is pushed into the parquet scan.
    e, s = F.col("eventName"), F.col("subEventName")
    return (e == "Shot") | ((e == "Free Kick") & s.isin("Free kick shot", "Penalty"))


def _penalty_filter() -> F.Column:
    return (F.col("eventName") == "Free Kick") & (F.col("subEventName") == "Penalty")


# --------------------------------------------------------------------------------------------
# Penalties

def penalty_success_of(events: DataFrame, players: DataFrame, min_attempts: int = 5) -> DataFrame:
    """Penalty attempts, goals and success rate per player with at least ``min_attempts``."""
    attempts = (events.where(_penalty_filter())
                .select("id", "playerId", has_tag("tags").alias("goal"))
                .dropDuplicates(["id"]))
    per_player = (attempts.groupBy("playerId")
                  .agg(F.count(F.lit(1)).alias("num_attempts"),
                       F.sum(F.col("goal").cast("bigint")).alias("num_goals"))
                  .where(F.col("num_attempts") >= min_attempts))
    names = players.select(F.col("wyId"), player_name("firstName", "lastName").alias("player_name"))
    return (per_player.join(names, per_player["playerId"] == names["wyId"], "left")
            .select("playerId", "player_name", "num_attempts", "num_goals",
                    safe_divide("num_goals", "num_attempts").alias("success_rate"))
            .orderBy(F.desc("success_rate"), F.desc("num_attempts"), F.asc("playerId")))


def penalty_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return penalty_success_of(t.match_events, t.players)


PENALTY_SUCCESS_SQL = """
WITH attempts AS (
  SELECT id, any_value(playerId) AS playerId,
         bool_or(coalesce(list_contains(list_transform(tags, lambda t: t.id), 101), false)) AS goal
  FROM match_events
  WHERE eventName = 'Free Kick' AND subEventName = 'Penalty'
  GROUP BY id
), per_player AS (
  SELECT playerId, count(*) AS num_attempts, CAST(sum(CAST(goal AS INT)) AS BIGINT) AS num_goals
  FROM attempts GROUP BY playerId HAVING count(*) >= 5
)
SELECT p.playerId, pl.firstName || ' ' || pl.lastName AS player_name, p.num_attempts, p.num_goals,
       p.num_goals / p.num_attempts AS success_rate
FROM per_player p LEFT JOIN players pl ON p.playerId = pl.wyId
ORDER BY success_rate DESC, num_attempts DESC, playerId
"""


# --------------------------------------------------------------------------------------------
# Shot geometry

def shot_geometry_of(events: DataFrame) -> DataFrame:
    """One row per distinct shot id: type, goal flag, distance, angle and match minute."""
    first = position("positions", 1)
    return (events.where(_shot_filter())
            .select("id", "matchId", "playerId", "teamId",
                    F.col("subEventName").alias("shot_type"),
                    has_tag("tags").alias("is_goal"),
                    shot_distance(first["x"], first["y"]).alias("shot_distance"),
                    shot_angle(first["x"], first["y"]).alias("shot_angle"),
                    match_minute("matchPeriod", "eventSec").alias("match_minute"))
            .dropDuplicates(["id"]))


def shot_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_geometry_of(Tables(spark, tables_dir).match_events)


_SHOTS_SQL = """
shots AS (
  SELECT * FROM match_events
  WHERE eventName = 'Shot' OR (eventName = 'Free Kick' AND subEventName IN ('Free kick shot', 'Penalty'))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
), geo AS (
  SELECT id, matchId, playerId, teamId, subEventName AS shot_type,
         coalesce(list_contains(list_transform(tags, lambda t: t.id), 101), false) AS is_goal,
         (100 - positions[1].x) * 105 / 100 AS dx, (60 - positions[1].y) * 68 / 100 AS dy,
         CASE matchPeriod WHEN '1H' THEN 0 WHEN '2H' THEN 45 WHEN 'E1' THEN 90 WHEN 'E2' THEN 105 ELSE 120 END
           + CAST(ceil(eventSec / 60) AS BIGINT) AS match_minute
  FROM shots
), geometry AS (
  SELECT id, matchId, playerId, teamId, shot_type, is_goal,
         sqrt(dx * dx + dy * dy) AS shot_distance,
         CASE WHEN 7.32 * dx = 0 AND dx * dx + dy * dy - 7.32 * 7.32 / 4 = 0 THEN NULL
              ELSE degrees(atan2(7.32 * dx, dx * dx + dy * dy - 7.32 * 7.32 / 4)) END AS shot_angle,
         CAST(match_minute AS BIGINT) AS match_minute
  FROM geo
)"""

SHOT_GEOMETRY_SQL = "WITH " + _SHOTS_SQL + "\nSELECT * FROM geometry"


# The same geometry for every event, as an analyst writes it with the registered functions.
EVENT_GEOMETRY_QUERY = """
SELECT id, any_value(shot_distance(x, y)) AS shot_distance, any_value(shot_angle(x, y)) AS shot_angle,
       any_value(match_minute(matchPeriod, eventSec)) AS match_minute
FROM (SELECT id, matchPeriod, eventSec, try_element_at(positions, 1).x AS x, try_element_at(positions, 1).y AS y
      FROM {events})
WHERE shot_angle(x, y) IS NOT NULL
GROUP BY id
"""


def event_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, angle and match minute of every event, by SQL that calls the registered geometry functions."""
    register_functions(spark)
    return spark.sql(EVENT_GEOMETRY_QUERY, events=Tables(spark, tables_dir).match_events)


EVENT_GEOMETRY_SQL = """
WITH e AS (
  SELECT id, matchPeriod, eventSec, (100 - positions[1].x) * 105 / 100 AS dx, (60 - positions[1].y) * 68 / 100 AS dy
  FROM match_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
)
SELECT id, sqrt(dx * dx + dy * dy) AS shot_distance, degrees(atan2(7.32 * dx, dx * dx + dy * dy - 7.32 * 7.32 / 4)) AS shot_angle,
       CAST(CASE matchPeriod WHEN '1H' THEN 0 WHEN '2H' THEN 45 WHEN 'E1' THEN 90 WHEN 'E2' THEN 105 ELSE 120 END
            + ceil(eventSec / 60) AS BIGINT) AS match_minute
FROM e WHERE dx IS NOT NULL AND dy IS NOT NULL AND NOT (dx = 0 AND dx * dx + dy * dy = 7.32 * 7.32 / 4)
"""


def shot_distance_profile_of(events: DataFrame, max_distance: float = 50.0) -> DataFrame:
    """Shots, goals and goal fraction per whole-number distance; the limit applies before rounding."""
    geo = shot_geometry_of(events).select("is_goal", "shot_distance")
    return (geo.where(F.col("shot_distance") <= max_distance)
            .groupBy(F.round("shot_distance").cast("bigint").alias("distance_bin"))
            .agg(F.count(F.lit(1)).alias("num_shots"),
                 F.sum(F.col("is_goal").cast("bigint")).alias("num_goals"))
            .withColumn("goal_fraction", safe_divide("num_goals", "num_shots"))
            .orderBy("distance_bin"))


def shot_distance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_distance_profile_of(Tables(spark, tables_dir).match_events)


SHOT_DISTANCE_PROFILE_SQL = "WITH " + _SHOTS_SQL + """
SELECT CAST(round(shot_distance) AS BIGINT) AS distance_bin, count(*) AS num_shots,
       CAST(sum(CAST(is_goal AS INT)) AS BIGINT) AS num_goals,
       sum(CAST(is_goal AS INT)) / count(*) AS goal_fraction
FROM geometry WHERE shot_distance <= 50
GROUP BY 1 ORDER BY 1
"""


def _with_competition(shots: DataFrame, matches: DataFrame, competitions: DataFrame,
                      columns: dict[str, str]) -> DataFrame:
    """Left-join shots to their match and competition, adding competition ``columns``."""
    m = matches.select(F.col("wyId").alias("_match_id"), F.col("competitionId").alias("_competition_id"))
    c = (competitions.select(F.col("wyId").alias("_comp_key"),
                                              *[F.col(src).alias(dst) for dst, src in columns.items()]))
    return (shots.join(m, shots["matchId"] == m["_match_id"], "left")
            .join(c, F.col("_competition_id") == c["_comp_key"], "left")
            .drop("_match_id", "_competition_id", "_comp_key"))


# --------------------------------------------------------------------------------------------
# Goal model

def goal_training_set_of(events: DataFrame, matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Non-World-Cup shots with a defined angle (penalties included)."""
    geo = shot_geometry_of(events).select("id", "matchId", "shot_type", "is_goal", "shot_distance", "shot_angle")
    joined = _with_competition(geo, matches, competitions, {"_competition_name": "name"})
    return (joined.where((F.col("_competition_name") != WORLD_CUP) & F.col("shot_angle").isNotNull())
            .select("id", "shot_type", "is_goal", "shot_distance", "shot_angle"))


def goal_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return goal_training_set_of(t.match_events, t.matches, t.competitions)


GOAL_TRAINING_SET_SQL = "WITH " + _SHOTS_SQL + """
SELECT g.id, g.shot_type, g.is_goal, g.shot_distance, g.shot_angle
FROM geometry g LEFT JOIN matches m ON g.matchId = m.wyId LEFT JOIN competitions c ON m.competitionId = c.wyId
WHERE c.name <> 'World Cup' AND g.shot_angle IS NOT NULL
"""

GOAL_FEATURES_NUMERIC = ("shot_distance", "shot_angle")
GOAL_FEATURES_CATEGORICAL = ("shot_type",)


def fit_goal_model(training: DataFrame):
    return models.train_logistic(training, "is_goal", GOAL_FEATURES_NUMERIC, GOAL_FEATURES_CATEGORICAL)


def _world_cup_shots(events: DataFrame, matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """The geometry of every shot of the World Cup, penalties included."""
    shots = _with_competition(shot_geometry_of(events), matches, competitions, {"_competition_name": "name"})
    return shots.where(F.col("_competition_name") == WORLD_CUP).drop("_competition_name")


def _with_known_type(model, shots: DataFrame) -> DataFrame:
    """``shots`` with the types that the model has not seen in training counted as plain shots."""
    seen = models.seen_values(model, "shot_type")
    known = F.coalesce(F.col("shot_type").isin([s for s in seen if s is not None]), F.lit(None in seen))
    return shots.withColumn("shot_type", F.when(known, F.col("shot_type")).otherwise("Shot"))


def _train_goal_model(spark: SparkSession, tables_dir: str):
    """The fitted and stored goal model, and its training rows, checkpointed so that they are extracted once."""
    checkpoint_dir(spark)
    training = goal_training_set(spark, tables_dir).checkpoint(eager=True)
    model = fit_goal_model(training)
    models.save_model(spark, model, GOAL_MODEL, {"tables": tables_dir})
    return model, training


def goal_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the goal model, store it as ``goal_model`` and return each training shot's fitted p_goal."""
    scored = models.positive_probability(*_train_goal_model(spark, tables_dir))
    return scored.select("id", "is_goal", F.col(models.PROB).alias("p_goal"))


def _goal_model(spark: SparkSession, tables_dir: str):
    """The stored goal model of these tables, else one trained now."""
    return models.load_model(spark, GOAL_MODEL, {"tables": tables_dir}) or _train_goal_model(spark, tables_dir)[0]


def goal_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC of the goal model and its quality band, on World Cup shots, penalties included.

    Shot types that the model has not seen count as plain shots. Without goals or without misses the AUC is NULL.
    """
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    model = _goal_model(spark, tables_dir)
    shots = _world_cup_shots(t.match_events, t.matches, t.competitions).where(F.col("shot_angle").isNotNull())
    scored = (models.log_odds(model, _with_known_type(model, shots))
              .select(models.LOG_ODDS, "is_goal").checkpoint(eager=True))
    outcomes = scored.select("is_goal").distinct().count()
    auc = models.roc_auc(scored, models.LOG_ODDS, "is_goal") if outcomes == 2 else None
    return (spark.range(1).select(F.lit(auc).cast("double").alias("roc_auc"))
            .withColumn("model_quality", model_quality("roc_auc")))


def unlikely_goals_of(model, events: DataFrame, matches: DataFrame, competitions: DataFrame,
                      players: DataFrame, teams: DataFrame) -> DataFrame:
    """World Cup goals other than penalties, scored by the goal model, least likely first."""
    geo = shot_geometry_of(events)
    joined = _with_competition(geo, matches, competitions, {"_competition_name": "name"})
    goals = joined.where((F.col("_competition_name") == WORLD_CUP) & F.col("is_goal")
                         & ~F.coalesce(F.col("shot_type") == "Penalty", F.lit(False)))
    scored = models.positive_probability(model, goals)
    m = matches.select(F.col("wyId").alias("_m"), F.to_date("dateutc").alias("match_date"),
                       F.col("label").alias("match_label"))
    p = players.select(F.col("wyId").alias("_p"), player_name().alias("player_name"))
    tm = (teams.select(F.col("wyId").alias("_t"), F.col("name").alias("team_name")))
    return (scored.join(p, scored["playerId"] == p["_p"], "left")
            .join(tm, scored["teamId"] == tm["_t"], "left")
            .join(m, scored["matchId"] == m["_m"], "left")
            .select("id", "playerId", "player_name", "team_name", "match_date", "match_label", "match_minute",
                    "shot_type", "shot_distance", "shot_angle", F.col(models.PROB).alias("predicted_goal_prob"))
            .orderBy(F.asc("predicted_goal_prob"), F.asc("id")))


def unlikely_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unlikely_goals_of(_goal_model(spark, tables_dir), t.match_events, t.matches, t.competitions,
                             t.players, t.teams)


def expected_goals_of(scored: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Shots, goals and expected goals per match and team, from shots with ``predicted_is_goal_prob``."""
    per_team = scored.groupBy("matchId", "teamId").agg(F.count("*").alias("num_shots"), F.count_if("is_goal").alias("num_goals"),
                                                       F.sum("predicted_is_goal_prob").alias("expected_goals"))
    labels = matches.select(F.col("wyId").alias("matchId"), F.col("label").alias("match_label"))
    names = teams.select(F.col("wyId").alias("teamId"), F.col("name").alias("team_name"))
    return (per_team.join(labels, "matchId", "left").join(names, "teamId", "left")
            .select("matchId", "teamId", "match_label", "team_name", "num_shots", "num_goals", "expected_goals"))


def expected_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every World Cup shot, store the scores as ``scored_shots``, and compare goals with expected goals.

    Missing distances and angles are replaced by the mean of the training rows.
    """
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    model = _goal_model(spark, tables_dir)
    shots = _world_cup_shots(t.match_events, t.matches, t.competitions).withColumn("stored_type", F.col("shot_type"))
    scored = models.predict(model, _with_known_type(model, shots), "is_goal")
    stored = replace_table(spark, scored.drop("shot_type").withColumnRenamed("stored_type", "shot_type"), "scored_shots", "soccer")
    return expected_goals_of(stored, t.matches, t.teams)


SHOT_TYPE_MODEL = "shot_type_model"


def create_model_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal probability per shot type, by a model that is created under a free name and can't be created again.

    A second request, for a model of World Cup shots under the same name, has to be refused.
    """
    t = Tables(spark, tables_dir)
    checkpoint_dir(spark)
    training = goal_training_set(spark, tables_dir).checkpoint(eager=True)
    fit = lambda rows: lambda: models.train_logistic(rows, "is_goal", (), GOAL_FEATURES_CATEGORICAL)
    models.remove_model(spark, SHOT_TYPE_MODEL)
    models.create_model(spark, SHOT_TYPE_MODEL, fit(training), {"tables": tables_dir})
    try:
        models.create_model(spark, SHOT_TYPE_MODEL, fit(_world_cup_shots(t.match_events, t.matches, t.competitions)), {"tables": tables_dir})
    except models.ModelExistsError:
        stored = models.load_model(spark, SHOT_TYPE_MODEL)
    else:
        raise RuntimeError(f"a second model could be created as {SHOT_TYPE_MODEL}")
    types = training.groupBy("shot_type").agg(F.count("*").alias("num_shots"))
    return models.positive_probability(stored, types).withColumnRenamed(models.PROB, "p_goal")


CREATE_MODEL_ONCE_SQL = "WITH training AS (" + GOAL_TRAINING_SET_SQL + """)
SELECT shot_type, count(*) AS num_shots, avg(CAST(is_goal AS INT)) AS p_goal FROM training GROUP BY 1
"""


# --------------------------------------------------------------------------------------------
# Team and minute summaries

def team_shot_summary_of(events: DataFrame, matches: DataFrame, competitions: DataFrame,
                         teams: DataFrame) -> DataFrame:
    """Shots, goals, goal fraction and mean distance per (competition name, team)."""
    geo = shot_geometry_of(events)
    per_match = (geo.groupBy("matchId", "teamId")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_goal").cast("bigint")).alias("g"),
                      F.sum("shot_distance").alias("d_sum"), F.count("shot_distance").alias("d_n")))
    joined = _with_competition(per_match, matches, competitions, {"competition_name": "name"})
    per_team = (joined.groupBy("competition_name", "teamId")
                .agg(F.sum("n").alias("num_shots"), F.sum("g").alias("num_goals"),
                     F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n")))
    tm = (teams.select(F.col("wyId").alias("_t"), F.col("name").alias("team_name")))
    return (per_team.join(tm, per_team["teamId"] == tm["_t"], "left")
            .select("competition_name", "teamId", "team_name", "num_shots", "num_goals",
                    safe_divide("num_goals", "num_shots").alias("goal_fraction"),
                    F.when(F.col("d_n") > 0, F.col("d_sum") / F.col("d_n")).alias("avg_distance")))


def team_shot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return team_shot_summary_of(t.match_events, t.matches, t.competitions, t.teams)


TEAM_SHOT_SUMMARY_SQL = "WITH " + _SHOTS_SQL + """
SELECT c.name AS competition_name, g.teamId, any_value(t.name) AS team_name, count(*) AS num_shots,
       CAST(sum(CAST(g.is_goal AS INT)) AS BIGINT) AS num_goals,
       sum(CAST(g.is_goal AS INT)) / count(*) AS goal_fraction, avg(g.shot_distance) AS avg_distance
FROM geometry g LEFT JOIN matches m ON g.matchId = m.wyId LEFT JOIN competitions c ON m.competitionId = c.wyId
LEFT JOIN teams t ON g.teamId = t.wyId
GROUP BY c.name, g.teamId
"""


def goals_by_match_minute_of(events: DataFrame, matches: DataFrame, competitions: DataFrame,
                             band_minutes: int = 15) -> DataFrame:
    """Shots and goals per band of match minutes, by competition type."""
    geo = shot_geometry_of(events).where(F.col("match_minute").isNotNull())
    band = (F.floor((F.col("match_minute") - 1) / band_minutes) * band_minutes).cast("bigint")
    per_match = (geo.groupBy("matchId", band.alias("band_start"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_goal").cast("bigint")).alias("g")))
    joined = _with_competition(per_match, matches, competitions, {"competition_type": "type"})
    return (joined.groupBy("competition_type", "band_start")
            .agg(F.sum("n").alias("num_shots"), F.sum("g").alias("num_goals"))
            .withColumn("goal_fraction", safe_divide("num_goals", "num_shots")))


def goals_by_match_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return goals_by_match_minute_of(t.match_events, t.matches, t.competitions)


GOALS_BY_MATCH_MINUTE_SQL = "WITH " + _SHOTS_SQL + """
SELECT c.type AS competition_type, CAST(15 * floor((g.match_minute - 1) / 15) AS BIGINT) AS band_start,
       count(*) AS num_shots, CAST(sum(CAST(g.is_goal AS INT)) AS BIGINT) AS num_goals,
       sum(CAST(g.is_goal AS INT)) / count(*) AS goal_fraction
FROM geometry g LEFT JOIN matches m ON g.matchId = m.wyId LEFT JOIN competitions c ON m.competitionId = c.wyId
WHERE g.match_minute IS NOT NULL
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------------------------
# Threat of passes

CELLS = 16 * 12


def cell_values(moves: list) -> np.ndarray:
    """The chance of scoring from each cell of the pitch, by shooting there or passing on.

    ``moves`` holds rows ``kind, start, reached, good, n``: n shots or passes from a cell, to a cell. The values
    solve ``value = (goals + values of the cells reached) / (shots + passes)``. Cells from which no row of
    passes leads to a goal are worth 0, and without them the equations have one solution.
    """
    tries, goals, passes = np.zeros(CELLS), np.zeros(CELLS), np.zeros((CELLS, CELLS))
    for row in moves:
        tries[row["start"]] += row["n"]
        if row["good"] and row["kind"] == "shot":
            goals[row["start"]] += row["n"]
        elif row["good"]:
            passes[row["start"], row["reached"]] += row["n"]
    scores = goals > 0
    while (grown := scores | (passes[:, scores].sum(1) > 0)).sum() > scores.sum():
        scores = grown
    values = np.zeros(CELLS)
    some = np.flatnonzero(scores)
    share = passes[np.ix_(some, some)] / tries[some, None]
    values[some] = np.linalg.solve(np.eye(len(some)) - share, goals[some] / tries[some])
    return values


def player_threat_of(events: DataFrame, players: DataFrame) -> DataFrame:
    """Passes of each player, and how much they raised the chance of scoring, by the value of the pitch cells they joined."""
    checkpoint_dir(events.sparkSession)
    start, end = (pitch_cell(position("positions", n)) for n in (1, 2))
    is_pass = F.col("eventName") == "Pass"
    acts = (events.where(is_pass | _shot_filter())
            .select("id", "playerId", F.when(is_pass, "pass").otherwise("shot").alias("kind"), start.alias("start"), F.when(is_pass, end).alias("reached"),
                    F.when(is_pass, has_tag("tags", ACCURATE_TAG)).otherwise(has_tag("tags")).alias("good"))
            .where(F.col("start").isNotNull() & ((F.col("kind") == "shot") | F.col("reached").isNotNull())).dropDuplicates(["id"]))
    acts = acts.groupBy("playerId", "kind", "start", "reached", "good").agg(F.count("*").alias("n")).checkpoint(eager=True)
    # One row at most per pair of cells comes to the driver.
    values = cell_values(acts.groupBy("kind", "start", "reached", "good").agg(F.sum("n").alias("n")).collect())
    value = lambda cell: F.element_at(F.lit(values.tolist()), F.col(cell) + 1)
    gain = value("reached") - value("start")
    added = F.sum(F.when(F.col("good") & (gain > 1e-9), gain * F.col("n")).otherwise(0.0))
    per_player = acts.where((F.col("kind") == "pass") & (F.col("playerId") != 0)).groupBy("playerId").agg(F.sum("n").alias("passes"), added.alias("threat_added"))
    names = players.select(F.col("wyId").alias("playerId"), player_name().alias("player_name"))
    return per_player.join(names, "playerId", "left").select("playerId", "player_name", "passes", "threat_added")


def player_threat(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return player_threat_of(t.match_events, t.players)
