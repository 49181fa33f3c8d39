"""Logistic models on query results: fit, store by name, score, evaluate.

Training is Spark ML: the executors compute gradients over their partitions and the driver
holds only the coefficients. Features are prepared in one pipeline so stored models score new
rows the same way: numeric NULLs are filled with the training mean, each string value and NULL get
an indicator of their own (values unseen in training have none, so they add no category term), and
the label may be boolean or 0/1.

Rows with equal features and label are counted once, with their number as weight. The iterations of a
fit then read no more rows than there are different ones.

A stored model is a version folder of its own whose description is written last. Readers take the
newest complete version, so replacing a model never disturbs them, nor another writer. Removing a model
adds a version without one. A name that only one writer may take is claimed as a table of the catalog,
which creates a table for one of them and refuses the others.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.session import store_path
from fieldstone.sources.store import quote, run_id

LABEL = "_label"
PROB = "_positive_prob"
WEIGHT = "_weight"
ROWS_PER_TASK = 100_000
LOG_ODDS = "_log_odds"


def logistic_pipeline(numeric: Sequence[str], categorical: Sequence[str], *, max_iter: int = 500,
                      tol: float = 1e-10) -> Pipeline:
    """Binary logistic regression with an intercept and no regularization (maximum likelihood)."""
    stages = []
    features: list[str] = []
    if numeric:
        imputed = [f"_imp_{c}" for c in numeric]
        stages.append(Imputer(inputCols=list(numeric), outputCols=imputed, strategy="mean"))
        features += imputed
    for c in categorical:
        stages.append(SQLTransformer(statement=f"SELECT *, coalesce('=' || {quote(c)}, 'null') AS {quote('_cat_' + c)} FROM __THIS__"))
        stages.append(StringIndexer(inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"_idx_{c}", outputCol=f"_ohe_{c}", dropLast=True))
        features.append(f"_ohe_{c}")
    stages.append(VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol=LABEL, weightCol=WEIGHT, regParam=0.0,
                                     elasticNetParam=0.0, fitIntercept=True, maxIter=max_iter, tol=tol,
                                     probabilityCol="_probability", rawPredictionCol="_raw",
                                     predictionCol="_prediction"))
    return Pipeline(stages=stages)


def _with_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn(LABEL, F.col(label).cast("double")).where(F.col(LABEL).isNotNull())


def train_logistic(df: DataFrame, label: str, numeric: Sequence[str] = (), categorical: Sequence[str] = (),
                   **options) -> PipelineModel:
    """Fit on ``df``; rows with a NULL label are left out.

    Fails when the fit has not converged within its iterations.
    """
    stages = logistic_pipeline(numeric, categorical, **options).getStages()
    columns = [*numeric, *categorical]
    data = _with_label(df, label).select(*columns, LABEL)
    # Missing numbers are filled with the mean of all rows, so that stage is fitted before equal rows are counted.
    filled = [stages.pop(0).fit(data)] if numeric else []
    rows = data.groupBy(*columns, LABEL).agg(F.count("*").cast("double").alias(WEIGHT)).persist()
    try:
        # Few rows are few tasks for each of the many iterations.
        few = rows.coalesce(-(-rows.count() // ROWS_PER_TASK) or 1)
        rest = Pipeline(stages=stages).fit(filled[0].transform(few) if filled else few)
    finally:
        rows.unpersist()
    model = PipelineModel([*filled, *rest.stages])
    fitted = model.stages[-1]
    if fitted.hasSummary and fitted.summary.totalIterations >= stages[-1].getMaxIter():
        raise RuntimeError(f"the fit has not converged after {fitted.summary.totalIterations} iterations")
    return model


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``_positive_prob``, the model's probability of label 1. Other columns pass through."""
    return _scored(model, df, "_probability", PROB)


def log_odds(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``_log_odds`` of label 1, which still ranks rows whose probabilities round to 0 or 1."""
    return _scored(model, df, "_raw", LOG_ODDS)


def seen_values(model: PipelineModel, column: str) -> list[str | None]:
    """The values of a categorical column that the model has an indicator for."""
    labels = next(s.labels for s in model.stages if isinstance(s, StringIndexerModel) and s.getInputCol() == f"_cat_{column}")
    return [None if label == "null" else label[1:] for label in labels]


def _scored(model: PipelineModel, df: DataFrame, vector: str, name: str) -> DataFrame:
    scored = model.transform(df)
    out = scored.withColumn(name, vector_to_array(F.col(vector)).getItem(1))
    helper = [c for c in out.columns if c.startswith(("_imp_", "_cat_", "_idx_", "_ohe_"))] + \
             ["_features", "_raw", "_probability", "_prediction"]
    return out.drop(*helper)


def predict(model: PipelineModel, df: DataFrame, label: str, threshold: float = 0.5) -> DataFrame:
    """Adds the probability of label 1, that of each label, and the label itself (1 above the threshold, else 0).

    Columns ``predicted_<label>_prob``, ``predicted_<label>_probs`` (array of label and prob, 1 first) and ``predicted_<label>``.
    """
    prob = F.col(f"predicted_{label}_prob")
    each = [F.struct(F.lit(value).cast("bigint").alias("label"), p.alias("prob")) for value, p in ((1, prob), (0, 1 - prob))]
    return (positive_probability(model, df).withColumnRenamed(PROB, f"predicted_{label}_prob")
            .withColumns({f"predicted_{label}_probs": F.array(*each), f"predicted_{label}": (prob > threshold).cast("bigint")}))


def roc_auc(scored: DataFrame, score: str | Column, label: str | Column) -> float:
    """Exact area under the ROC curve (ties count one half), computed by a distributed sort."""
    df = scored.select(F.col(score).cast("double").alias("_score") if isinstance(score, str) else score.alias("_score"),
                       (F.col(label) if isinstance(label, str) else label).cast("double").alias(LABEL))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol=LABEL,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(df))


def model_path(spark: SparkSession, name: str) -> str:
    return store_path(spark, "models", name)


ABOUT = "name string, trained_on string, saved_at timestamp, path string"


def _versions(spark: SparkSession, name: str) -> list:
    """Descriptions of the complete versions of a stored model since it was last removed, newest first."""
    try:
        found = spark.read.schema(ABOUT).json(model_path(spark, name) + "/v=*/about")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    versions = found.orderBy(F.desc("saved_at"), F.desc("path")).collect()
    return list(itertools.takewhile(lambda version: version["path"] is not None, versions))


def _describe(spark: SparkSession, name: str, version: str, model: str | None, trained_on: dict | None) -> None:
    about = spark.range(1).select(F.lit(name).alias("name"), F.lit(json.dumps(trained_on or {}, sort_keys=True)).alias("trained_on"),
                                  F.current_timestamp().alias("saved_at"), F.lit(model).cast("string").alias("path"))
    about.coalesce(1).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(version + "/about")


def save_model(spark: SparkSession, model: PipelineModel, name: str, trained_on: dict | None = None) -> str:
    """Store ``model`` as the newest version of ``name``; ``trained_on`` records its input."""
    path = f"{model_path(spark, name)}/v={run_id()}"
    model.write().save(path + "/model")
    _describe(spark, name, path, path + "/model", trained_on)
    return path


class ModelExistsError(ValueError):
    """A model of that name is stored already, or another writer has just taken the name."""


def _claim(name: str) -> str:
    return quote(f"model_{name}")


def create_model(spark: SparkSession, name: str, fit: Callable[[], PipelineModel], trained_on: dict | None = None) -> PipelineModel:
    """Fit and store a model under a name that is free; of several writers at once, one succeeds.

    If the name is taken, nothing is fitted or stored. The name stays taken until :func:`remove_model`,
    also if the writer that took it was lost before its model was complete.
    """
    try:
        if _versions(spark, name):
            raise ModelExistsError(f"model {name} exists")
        spark.sql(f"CREATE TABLE {_claim(name)} (name string) USING parquet LOCATION '{model_path(spark, name)}/claims/{run_id()}'")
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        raise ModelExistsError(f"model {name} exists") from error
    try:
        model = fit()
        save_model(spark, model, name, trained_on)
    except BaseException:
        spark.sql(f"DROP TABLE {_claim(name)}")
        raise
    return model


def remove_model(spark: SparkSession, name: str) -> None:
    """Free the name of a stored model, if there is one. Its files stay for readers that still use them."""
    if _versions(spark, name):
        _describe(spark, name, f"{model_path(spark, name)}/v={run_id()}", None, None)
    spark.sql(f"DROP TABLE IF EXISTS {_claim(name)}")


def load_model(spark: SparkSession, name: str, trained_on: dict | None = None) -> PipelineModel | None:
    """The newest model stored under ``name``; None when absent or (if given) never trained on that input."""
    wanted = None if trained_on is None else json.dumps(trained_on, sort_keys=True)
    for version in _versions(spark, name):
        if wanted in (None, version["trained_on"]):
            return PipelineModel.load(version["path"])
    return None
