"""Models of return buyers and of goals, on the generated tables."""

import numpy as np
import pytest

from fieldstone.operators import models
from fieldstone.plans import sessions, soccer
from oracle import duck, duck_rows


def auc(scores, labels) -> float:
    """The share of pairs of a buyer and another visitor that the scores order rightly; ties count one half."""
    ones, zeros = np.array(scores)[np.array(labels) == 1], np.array(scores)[np.array(labels) == 0]
    return float(((ones[:, None] > zeros).sum() + 0.5 * (ones[:, None] == zeros).sum()) / (len(ones) * len(zeros)))


BANDS = [(0.9, "good"), (0.8, "fair"), (0.7, "decent"), (0.6, "not great"), (-1, "poor")]


@pytest.mark.parametrize(("job", "name", "features"), [
    (sessions.baseline_buyer_model, "basic_buyer_model", sessions.first_visit_features_of),
    (sessions.improved_buyer_model, "improved_buyer_model", sessions.session_features_of)])
def test_holdout_auc(spark, sf_mid, job, name, features):
    """The reported AUC is that of the stored model on the months after the training range."""
    [row] = job(spark, sf_mid).collect()
    holdout = features(spark.read.parquet(f"{sf_mid}/web_sessions.parquet"), *sessions.HOLDOUT_RANGE)
    scored = models.positive_probability(models.load_model(spark, name), holdout).select(models.PROB, sessions.LABEL).collect()
    want = auc([r[0] for r in scored], [r[1] for r in scored])
    assert abs(row.roc_auc - want) < 1e-9
    assert row.model_quality == next(band for least, band in BANDS if want > least)


def test_ranked_buyers(spark, sf_mid):
    """Every first visit of the range is listed, the likeliest buyers first."""
    rows = sessions.rank_return_buyers(spark, sf_mid).collect()
    features = sessions.session_features_of(spark.read.parquet(f"{sf_mid}/web_sessions.parquet"), *sessions.SCORE_RANGE)
    assert sorted(r.unique_session_id for r in rows) == sorted(r.unique_session_id for r in features.collect())
    order = [(-r.predicted_will_buy_on_return_visit, -r.predicted_will_buy_prob, r.unique_session_id) for r in rows]
    assert order == sorted(order)
    assert all((r.predicted_will_buy_prob > 0.5) == r.predicted_will_buy_on_return_visit for r in rows)


def test_goal_model_evaluation(spark, sf_mid):
    [row] = soccer.goal_model_evaluation(spark, sf_mid).collect()
    soccer.expected_goals(spark, sf_mid)
    shots = [s for s in spark.table("scored_shots").collect() if s.shot_angle is not None]
    assert abs(row.roc_auc - auc([s.predicted_is_goal_prob for s in shots], [int(s.is_goal) for s in shots])) < 0.01
    assert row.model_quality == next(band for least, band in BANDS if row.roc_auc > least)


@pytest.mark.parametrize("name", ["sf_mid", "odd_dir"])
def test_a_model_of_shot_types_gives_their_share_of_goals(spark, request, name):
    tables = request.getfixturevalue(name)
    got = {r.shot_type: (r.num_shots, r.p_goal) for r in soccer.create_model_once(spark, tables).collect()}
    want = {kind: (n, share) for kind, n, share in duck_rows(duck(tables), soccer.CREATE_MODEL_ONCE_SQL)}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] - share) < 1e-3 for k, (n, share) in want.items())
