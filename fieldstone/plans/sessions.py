"""Web-session analyses: return-buyer labels, first-visit features, funnels and buyer models.

The export repeats about 0.3% of rows in full, and ``(fullVisitorId, visitId)`` is not unique,
so "one row per session" means one row per distinct full row. :func:`distinct_rows` shuffles a
row digest plus the few columns each analysis uses instead of whole rows with their hit arrays.
The furthest checkout step is read from the hit array in place (``array_max`` over a
``transform``), which avoids exploding hits and regrouping them on ten keys.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstone.functions.common import model_quality, safe_divide
from fieldstone.operators import models
from fieldstone.operators.dedup import distinct_rows
from fieldstone.session import checkpoint_dir
from fieldstone.sources.tables import Tables

TRAIN_RANGE = ("20160801", "20170430")
HOLDOUT_RANGE = ("20170501", "20170630")
SCORE_RANGE = ("20170701", "20170801")

SESSION_NUMERIC = ("latest_ecommerce_progress", "bounces", "time_on_site", "pageviews")
SESSION_CATEGORICAL = ("source", "medium", "channelGrouping", "deviceCategory", "country")
LABEL = "will_buy_on_return_visit"


def furthest_checkout_step(hits: str | Column = "hits") -> Column:
    """Largest ``eCommerceAction.action_type`` over the hits, read as an integer; NULLs ignored."""
    h = F.col(hits) if isinstance(hits, str) else hits
    return F.array_max(F.transform(h, lambda x: x["eCommerceAction"]["action_type"].try_cast("bigint")))


def has_hits(hits: str = "hits") -> Column:
    return F.coalesce(F.size(F.col(hits)) > 0, F.lit(False))


def _in_range(start: str, end: str) -> Column:
    return (F.col("date") >= start) & (F.col("date") <= end)


# --------------------------------------------------------------------------------------------
# Label and features

def return_buyer_label_of(sessions: DataFrame) -> DataFrame:
    """1 for visitors with a transaction on a return visit (``newVisits`` NULL), else 0.

    Reads every date on purpose: the label looks ahead of the feature window.
    """
    bought_on_return = (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()
    return (sessions.groupBy("fullVisitorId")
            .agg(F.max(F.when(bought_on_return, 1).otherwise(0)).cast("bigint").alias(LABEL)))


def return_buyer_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_buyer_label_of(Tables(spark, tables_dir).web_sessions)


RETURN_BUYER_LABEL_SQL = """
SELECT fullVisitorId,
       CAST(max(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS will_buy_on_return_visit
FROM web_sessions GROUP BY fullVisitorId
"""


def first_visit_features_of(sessions: DataFrame, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]) -> DataFrame:
    """Bounces and time on site (NULL as 0) of first visits in ``[start, end]``, with the label."""
    first = sessions.where((F.col("totals.newVisits") == 1) & _in_range(start, end))
    rows = distinct_rows(first, ["fullVisitorId", "visitId",
                                 F.coalesce(F.col("totals.bounces"), F.lit(0)).cast("bigint").alias("bounces"),
                                 F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).cast("bigint").alias("time_on_site")])
    return rows.join(return_buyer_label_of(sessions), "fullVisitorId", "inner")


def first_visit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_visit_features_of(Tables(spark, tables_dir).web_sessions)


_LABEL_CTE = """label AS (
  SELECT fullVisitorId,
         CAST(max(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS will_buy_on_return_visit
  FROM web_sessions GROUP BY fullVisitorId
)"""

FIRST_VISIT_FEATURES_SQL = "WITH " + _LABEL_CTE + """, firsts AS (
  SELECT DISTINCT * FROM web_sessions
  WHERE totals.newVisits = 1 AND date BETWEEN '20160801' AND '20170430'
)
SELECT f.fullVisitorId, f.visitId, coalesce(f.totals.bounces, 0) AS bounces,
       coalesce(f.totals.timeOnSite, 0) AS time_on_site, l.will_buy_on_return_visit
FROM firsts f JOIN label l USING (fullVisitorId)
"""


def session_features_of(sessions: DataFrame, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]) -> DataFrame:
    """Nine features per first-visit session with hits in ``[start, end]``, with the label."""
    first = sessions.where((F.col("totals.newVisits") == 1) & _in_range(start, end) & has_hits())
    rows = distinct_rows(first, [
        "fullVisitorId",
        F.concat(F.col("fullVisitorId"), F.lit("-"), F.col("visitId").cast("string")).alias("unique_session_id"),
        furthest_checkout_step().alias("latest_ecommerce_progress"),
        F.coalesce(F.col("totals.bounces"), F.lit(0)).cast("bigint").alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).cast("bigint").alias("time_on_site"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        "channelGrouping",
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
    ])
    return (rows.join(return_buyer_label_of(sessions), "fullVisitorId", "inner")
            .select("unique_session_id", LABEL, *SESSION_NUMERIC, *SESSION_CATEGORICAL))


def session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_features_of(Tables(spark, tables_dir).web_sessions)


SESSION_FEATURES_SQL = "WITH " + _LABEL_CTE + """, firsts AS (
  SELECT DISTINCT * FROM web_sessions
  WHERE totals.newVisits = 1 AND date BETWEEN '20160801' AND '20170430' AND len(hits) > 0
)
SELECT f.fullVisitorId || '-' || CAST(f.visitId AS VARCHAR) AS unique_session_id, l.will_buy_on_return_visit,
       list_max(list_transform(f.hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT)))
         AS latest_ecommerce_progress,
       coalesce(f.totals.bounces, 0) AS bounces, coalesce(f.totals.timeOnSite, 0) AS time_on_site,
       coalesce(f.totals.pageviews, 0) AS pageviews, f.trafficSource.source AS source,
       f.trafficSource.medium AS medium, f.channelGrouping, f.device.deviceCategory AS deviceCategory,
       coalesce(f.geoNetwork.country, '') AS country
FROM firsts f JOIN label l USING (fullVisitorId)
"""


# --------------------------------------------------------------------------------------------
# Revenue of return visits

def return_revenue_by_first_channel_of(sessions: DataFrame) -> DataFrame:
    """Visitors, return buyers, and what return visits bought, per channel that first brought the visitor.

    The first channel is that of the earliest visit with ``newVisits = 1`` (the smallest name, if tied); NULL without one.
    Sessions are summed to one row per visitor, on each partition first, so a visitor with very many costs no more.
    """
    new = F.when(F.col("totals.newVisits") == 1, F.struct("visitStartTime", "channelGrouping"))
    returning = lambda total: F.when(F.col("totals.newVisits").isNull(), F.col(total))
    rows = distinct_rows(sessions, ["fullVisitorId", new.alias("first"), returning("totals.transactions").alias("transactions"),
                                    returning("totals.transactionRevenue").alias("revenue")])
    visitors = rows.groupBy("fullVisitorId").agg(F.min("first").getField("channelGrouping").alias("first_channel"), F.sum("transactions").alias("transactions"),
                                                 F.sum("revenue").alias("revenue"), F.max(F.col("transactions") > 0).alias("bought"))
    zero = F.lit(0)
    return visitors.groupBy("first_channel").agg(
        F.count("*").alias("visitors"), F.count_if("bought").alias("return_buyers"), F.coalesce(F.sum("transactions"), zero).alias("transactions"),
        (F.coalesce(F.sum("revenue"), zero) / 1_000_000).alias("revenue"))


def return_revenue_by_first_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_revenue_by_first_channel_of(Tables(spark, tables_dir).web_sessions)


RETURN_REVENUE_BY_FIRST_CHANNEL_SQL = "WITH " + _LABEL_CTE + """, s AS (
  SELECT DISTINCT * FROM web_sessions
), firsts AS (
  SELECT fullVisitorId, channelGrouping AS first_channel FROM s WHERE totals.newVisits = 1
  QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, channelGrouping) = 1
), later AS (
  SELECT fullVisitorId, sum(totals.transactions) AS transactions, sum(totals.transactionRevenue) AS revenue
  FROM s WHERE totals.newVisits IS NULL GROUP BY 1
)
SELECT first_channel, count(*) AS visitors, CAST(sum(will_buy_on_return_visit) AS BIGINT) AS return_buyers,
       CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions, coalesce(sum(revenue), 0) / 1000000 AS revenue
FROM label LEFT JOIN firsts USING (fullVisitorId) LEFT JOIN later USING (fullVisitorId)
GROUP BY 1
"""


# --------------------------------------------------------------------------------------------
# Buyer models

def _fit_and_evaluate(spark: SparkSession, train: DataFrame, holdout: DataFrame, numeric, categorical,
                      name: str, tables_dir: str, tol: float = 1e-10) -> DataFrame:
    checkpoint_dir(spark)
    train = train.checkpoint(eager=True)
    model = models.train_logistic(train, LABEL, numeric, categorical, tol=tol)
    models.save_model(spark, model, name, {"tables": tables_dir})
    auc = models.roc_auc(models.positive_probability(model, holdout), models.PROB, LABEL)
    return (spark.createDataFrame([(auc,)], "roc_auc double")
            .withColumn("model_quality", model_quality("roc_auc")))


def baseline_buyer_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on first-visit bounces and time on site; report holdout AUC and its band.

    The model is stored as ``basic_buyer_model``.
    """
    s = Tables(spark, tables_dir).web_sessions
    return _fit_and_evaluate(spark, first_visit_features_of(s, *TRAIN_RANGE), first_visit_features_of(s, *HOLDOUT_RANGE),
                             ("bounces", "time_on_site"), (), "basic_buyer_model", tables_dir)


def improved_buyer_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the nine session features; report holdout AUC and its band.

    The model is stored as ``improved_buyer_model``.
    """
    s = Tables(spark, tables_dir).web_sessions
    return _fit_and_evaluate(spark, session_features_of(s, *TRAIN_RANGE), session_features_of(s, *HOLDOUT_RANGE),
                             SESSION_NUMERIC, SESSION_CATEGORICAL, "improved_buyer_model", tables_dir, tol=1e-8)


def rank_return_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on session features, score 20170701-20170801 first visits, most likely buyers first.

    The model is stored as ``session_buyer_model``.
    """
    checkpoint_dir(spark)
    s = Tables(spark, tables_dir).web_sessions
    train = session_features_of(s, *TRAIN_RANGE).checkpoint(eager=True)
    model = models.train_logistic(train, LABEL, SESSION_NUMERIC, SESSION_CATEGORICAL, tol=1e-8)
    models.save_model(spark, model, "session_buyer_model", {"tables": tables_dir})
    scored = (models.predict(model, session_features_of(s, *SCORE_RANGE), LABEL)
              .drop(f"predicted_{LABEL}_probs").withColumnRenamed(f"predicted_{LABEL}_prob", "predicted_will_buy_prob"))
    return scored.orderBy(F.desc(f"predicted_{LABEL}"), F.desc("predicted_will_buy_prob"), "unique_session_id")


# --------------------------------------------------------------------------------------------
# Session reports

def daily_session_totals_of(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct visitors, pageviews, transactions and revenue per ``date``."""
    rows = distinct_rows(sessions, ["date", "fullVisitorId",
                                    F.col("totals.pageviews").alias("pv"),
                                    F.coalesce(F.col("totals.transactions"), F.lit(0)).alias("tx"),
                                    F.coalesce(F.col("totals.transactionRevenue"), F.lit(0)).alias("rev")])
    return (rows.groupBy("date")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.countDistinct("fullVisitorId").alias("visitors"),
                 F.coalesce(F.sum("pv"), F.lit(0)).cast("bigint").alias("pageviews"),
                 F.sum("tx").cast("bigint").alias("transactions"),
                 (F.sum("rev") / F.lit(1_000_000.0)).alias("revenue")))


def daily_session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_session_totals_of(Tables(spark, tables_dir).web_sessions)


DAILY_SESSION_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM web_sessions)
SELECT date, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors,
       CAST(coalesce(sum(totals.pageviews), 0) AS BIGINT) AS pageviews,
       CAST(sum(coalesce(totals.transactions, 0)) AS BIGINT) AS transactions,
       sum(coalesce(totals.transactionRevenue, 0)) / 1000000.0 AS revenue
FROM s GROUP BY date
"""


def checkout_funnel_of(sessions: DataFrame) -> DataFrame:
    """Sessions per furthest checkout step (NULL included) and their share of all sessions with hits."""
    rows = distinct_rows(sessions.where(has_hits()), [furthest_checkout_step().alias("latest_ecommerce_progress")])
    counts = rows.groupBy("latest_ecommerce_progress").agg(F.count(F.lit(1)).alias("sessions"))
    # One row per step value: the total is a window over a handful of rows.
    total = F.sum("sessions").over(Window.partitionBy())
    return counts.withColumn("share", safe_divide(F.col("sessions"), total))


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_funnel_of(Tables(spark, tables_dir).web_sessions)


CHECKOUT_FUNNEL_SQL = """
WITH s AS (SELECT DISTINCT * FROM web_sessions WHERE len(hits) > 0),
steps AS (
  SELECT list_max(list_transform(hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT))) AS step FROM s
)
SELECT step AS latest_ecommerce_progress, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM steps GROUP BY step
"""


def channel_conversion_of(sessions: DataFrame) -> DataFrame:
    """Sessions, converting sessions and conversion rate per (channel, device category)."""
    rows = distinct_rows(sessions, ["channelGrouping", F.col("device.deviceCategory").alias("deviceCategory"),
                                    F.coalesce(F.col("totals.transactions") > 0, F.lit(False)).alias("converted")])
    return (rows.groupBy("channelGrouping", "deviceCategory")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converting_sessions"))
            .withColumn("conversion_rate", safe_divide("converting_sessions", "sessions")))


def channel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_conversion_of(Tables(spark, tables_dir).web_sessions)


CHANNEL_CONVERSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM web_sessions)
SELECT channelGrouping, device.deviceCategory AS deviceCategory, count(*) AS sessions,
       count(*) FILTER (WHERE totals.transactions > 0) AS converting_sessions,
       (count(*) FILTER (WHERE totals.transactions > 0)) / count(*) AS conversion_rate
FROM s GROUP BY 1, 2
"""


def grouped_auc(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Exact ROC AUC of ``score`` for ``label`` per ``group`` (ties count one half).

    Rows are first counted per (group, score), so the ordered window that accumulates the
    negatives below each score runs over distinct scores only, not over rows.
    """
    per_score = (df.groupBy(group, score)
                 .agg(F.sum(F.col(label).cast("bigint")).alias("_pos"),
                      F.sum((1 - F.col(label)).cast("bigint")).alias("_neg")))
    below = Window.partitionBy(group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    return (ranked.groupBy(group)
            .agg(F.sum("_pos").cast("bigint").alias("positives"), F.sum("_neg").cast("bigint").alias("negatives"),
                 F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"))
            .select(group, "positives", "negatives",
                    F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc")))


def auc_by_channel_of(sessions: DataFrame) -> DataFrame:
    """AUC of time on site as a score for purchase, per channel."""
    rows = distinct_rows(sessions, ["channelGrouping",
                                    F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("score"),
                                    F.when(F.col("totals.transactions") > 0, 1).otherwise(0).alias("label")])
    return grouped_auc(rows, "channelGrouping", "score", "label")


def auc_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return auc_by_channel_of(Tables(spark, tables_dir).web_sessions)


AUC_BY_CHANNEL_SQL = """
WITH s AS (
  SELECT channelGrouping, coalesce(totals.timeOnSite, 0) AS score,
         CASE WHEN totals.transactions > 0 THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT * FROM web_sessions)
), counts AS (
  SELECT channelGrouping, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives
  FROM s GROUP BY channelGrouping
), wins AS (
  SELECT p.channelGrouping,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
  FROM s p JOIN s n ON p.channelGrouping IS NOT DISTINCT FROM n.channelGrouping AND p.label = 1 AND n.label = 0
  GROUP BY p.channelGrouping
)
SELECT c.channelGrouping, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN w.w / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN wins w ON c.channelGrouping IS NOT DISTINCT FROM w.channelGrouping
"""


def check_session_keys_of(sessions: DataFrame, keys=("fullVisitorId", "visitId")) -> DataFrame:
    """Keys held by more than one row: how many rows, and how many distinct versions.

    Only rows of repeated keys are compared in full: the key counts are aggregated first
    (partial aggregation on each partition), and a semi join brings back just those rows.
    """
    keys = list(keys)
    counts = sessions.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    repeated = sessions.join(counts.select(*keys), keys, "left_semi")
    versions = repeated.dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_versions"))
    return counts.join(versions, keys, "inner").select(*keys, "copies", "distinct_versions")


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_session_keys_of(Tables(spark, tables_dir).web_sessions)


CHECK_PRIMARY_KEY_SQL = """
SELECT fullVisitorId, visitId, count(*) AS copies,
       count(DISTINCT (visitNumber, visitStartTime, date, totals, trafficSource, channelGrouping, device,
                       geoNetwork, hits)) AS distinct_versions
FROM web_sessions GROUP BY fullVisitorId, visitId HAVING count(*) > 1
"""


def page_flow_of(sessions: DataFrame) -> DataFrame:
    """Views, entrances and exits of every page, and the other page most often viewed next.

    A page is a path before its first '?'. Each view is counted with the one behind it, so pages and pairs
    of pages come from one shuffle.
    """
    views = F.filter("hits", lambda h: (h["type"] == "PAGE") & h["page"]["pagePath"].isNotNull())
    paths = F.transform(views, lambda h: F.substring_index(h["page"]["pagePath"], "?", 1))
    rows = distinct_rows(sessions.where(has_hits()), [paths.alias("pages")])
    steps = rows.select(F.posexplode(F.arrays_zip("pages", F.slice("pages", F.lit(2), F.size("pages")).alias("next"))).alias("place", "step"))
    pairs = (steps.groupBy(F.col("step.pages").alias("page"), F.col("step.next").alias("next"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("place") == 0).alias("entrances")))
    follower = F.when(F.col("next") != F.col("page"), F.struct((-F.col("n")).alias("less"), "next"))
    pages = pairs.groupBy("page").agg(F.sum("n").alias("views"), F.sum("entrances").alias("entrances"), F.sum(F.when(F.col("next").isNull(), F.col("n"))).alias("exits"),
                                      F.min(follower).alias("best"))
    exits, none = F.coalesce("exits", F.lit(0)), F.lit(0).cast("bigint")
    return pages.select("page", "views", "entrances", exits.alias("exits"), safe_divide(exits, "views").alias("exit_rate"),
                        F.col("best.next").alias("next_page"), F.coalesce(-F.col("best.less"), none).alias("next_views"))


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_flow_of(Tables(spark, tables_dir).web_sessions)


PAGE_FLOW_SQL = """
WITH s AS (
  SELECT row_number() OVER () AS session, hits FROM (SELECT DISTINCT * FROM web_sessions)
), h AS (
  SELECT session, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM s
), v AS (
  SELECT session, place, string_split(hit.page.pagePath, '?')[1] AS page FROM h WHERE hit.type = 'PAGE' AND hit.page.pagePath IS NOT NULL
), w AS (
  SELECT page, lag(place) OVER o IS NULL AS first, lead(place) OVER o IS NULL AS last, lead(page) OVER o AS next FROM v WINDOW o AS (PARTITION BY session ORDER BY place)
), pairs AS (
  SELECT page, next AS next_page, count(*) AS next_views FROM w WHERE next <> page GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY next_views DESC, next_page) = 1
)
SELECT page, count(*) AS views, count(*) FILTER (WHERE first) AS entrances, count(*) FILTER (WHERE last) AS exits,
       count(*) FILTER (WHERE last) / count(*) AS exit_rate, any_value(next_page) AS next_page, coalesce(any_value(next_views), 0) AS next_views
FROM w LEFT JOIN pairs USING (page) GROUP BY page
"""
