"""Stored models and encoding of categories, on rows made up for the tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldstone.operators import models
from fieldstone.plans import soccer


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [(kind, float(x), (x * 7 + len(kind or "")) % 3 == 0) for kind in ("a", "bb", None) for x in range(40)]
    return models.train_logistic(spark.createDataFrame(rows, "kind string, x double, y boolean"), "y", ["x"], ["kind"])


def test_null_has_its_own_term_and_unseen_values_have_none(spark, fitted):
    scored = models.positive_probability(fitted, spark.createDataFrame([("new", 1.0), ("other", 1.0), (None, 1.0)], "kind string, x double"))
    new, other, null = (r[models.PROB] for r in scored.collect())
    assert new == other != null
    assert scored.columns == ["kind", "x", models.PROB]


def test_model_versions(spark, fitted):
    assert models.load_model(spark, "absent") is None
    with ThreadPoolExecutor() as pool:
        paths = set(pool.map(lambda k: models.save_model(spark, fitted, "shared", {"run": k}), range(3)))
    assert len(paths) == 3 and all(models.load_model(spark, "shared", {"run": k}) for k in range(3))
    assert models.load_model(spark, "shared", {"run": 9}) is None
    with pytest.raises(models.ModelExistsError):
        models.create_model(spark, "shared", pytest.fail)


def test_of_two_creators_one_succeeds(spark, fitted):
    """Both ask at the same time; the stored model is that of the one that got the name."""
    def create(k):
        try:
            models.create_model(spark, "contested", lambda: fitted, {"run": k})
        except models.ModelExistsError:
            return None
        return k
    for _ in range(2):
        models.remove_model(spark, "contested")
        assert models.load_model(spark, "contested") is None
        with ThreadPoolExecutor() as pool:
            winners = [k for k in pool.map(create, range(4)) if k is not None]
        assert len(winners) == 1 and models.load_model(spark, "contested", {"run": winners[0]})


def test_a_failed_fit_frees_the_name(spark, fitted):
    def fail():
        raise RuntimeError("no data")
    with pytest.raises(RuntimeError, match="no data"):
        models.create_model(spark, "retried", fail)
    assert models.create_model(spark, "retried", lambda: fitted) is fitted


def test_repeated_rows_weigh_as_much_as_they_are_many(spark):
    """With one indicator per kind, a fitted probability is the kind's share of ones; missing numbers get the mean of all rows."""
    rows = [("a", 1)] * 3 + [("a", 0)] * 9 + [("b", 1)] * 4 + [("b", 0)]
    df = spark.createDataFrame(rows, "kind string, y int")
    scored = models.positive_probability(models.train_logistic(df, "y", (), ["kind"]), df.distinct())
    assert all(abs(r[models.PROB] - {"a": 0.25, "b": 0.8}[r.kind]) < 1e-6 for r in scored.collect())
    numbers = spark.createDataFrame([(1.0, 0), (1.0, 0), (1.0, 1), (5.0, 1), (5.0, 0), (None, 1)], "x double, y int")
    assert models.train_logistic(numbers, "y", ["x"]).stages[0].surrogateDF.first()["x"] == 2.6


def test_expected_goals(spark, sf_mid):
    """Summed by hand from the stored shots; every shot of a World Cup match is scored."""
    rows = soccer.expected_goals(spark, sf_mid).collect()
    shots = spark.table("scored_shots").collect()
    assert rows and sum(r.num_shots for r in rows) == len(shots) == len({s.id for s in shots})
    for r in rows:
        own = [s for s in shots if (s.matchId, s.teamId) == (r.matchId, r.teamId)]
        assert (r.num_shots, r.num_goals) == (len(own), sum(s.is_goal for s in own))
        assert abs(r.expected_goals - sum(s.predicted_is_goal_probs[0].prob for s in own)) < 1e-9 and 0 <= r.expected_goals <= r.num_shots
        assert all(s.predicted_is_goal_probs[0].label == 1 for s in own)


def test_goal_queries_run_side_by_side(spark, sf_small):
    with ThreadPoolExecutor() as pool:
        trained, unlikely = (pool.submit(lambda job=job: job(spark, sf_small).count()) for job in (soccer.goal_model_training, soccer.unlikely_goals))
        assert trained.result() > 0 and unlikely.result() >= 0


def test_prediction_lists_the_positive_class_first(spark):
    rows = spark.createDataFrame([(float(i), i % 3 == 0, "x" if i % 2 else None) for i in range(30)], "v double, y boolean, kind string")
    model = models.train_logistic(rows, "y", ["v"], ["kind"])
    assert models.seen_values(model, "kind") == ["x", None]
    for r in models.predict(model, rows, "y", threshold=0.3).collect():
        assert [p.label for p in r.predicted_y_probs] == [1, 0]
        assert r.predicted_y_probs[0].prob == r.predicted_y_prob and abs(sum(p.prob for p in r.predicted_y_probs) - 1) < 1e-12
        assert r.predicted_y == int(r.predicted_y_prob > 0.3)


def test_a_fit_that_has_not_converged_fails(spark):
    rows = spark.createDataFrame([(float(i), i % 3 == 0) for i in range(30)], "v double, y boolean")
    with pytest.raises(RuntimeError, match="converged"):
        models.train_logistic(rows, "y", ["v"], max_iter=1)
