"""Joins for hot keys and time intervals, and the reports built on them."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldstone.operators.intervals import join_intervals
from fieldstone.operators.skew import split_join
from fieldstone.plans import  recommendations
from fieldstone.sources.tables import read_table
from oracle import assert_same, duck


def test_split_join_spreads_a_hot_key(spark):
    """Half of all rows share key 0; the result is that of a plain join, dealt over many parts."""
    left = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    right = spark.range(20).select((F.col("id") % 5).alias("k"), (F.col("id") * 10).alias("w"))
    got = split_join(left, right, "k", "id", shares=20)
    assert got.columns == ["k", "id", "w"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, left.join(right, "k").collect()))
    assert split_join(left.limit(0), right, "k", "id").count() == 0


def test_join_intervals(spark):
    """Ends are exclusive, intervals may overlap or be empty, and blocks neither lose nor repeat a match."""
    moments = spark.range(0, 4000, 7).select((F.col("id") % 2).alias("k"), F.timestamp_seconds("id").alias("at"))
    spans = [(0, 0, 4000), (0, 14, 28), (1, 3000, 3000), (1, 2000, 3001), (2, 0, 9999), (1, 899, 901)]
    intervals = spark.createDataFrame(spans, "k long, a long, b long").select("k", F.timestamp_seconds("a").alias("a"), F.timestamp_seconds("b").alias("b"))
    got = sorted((r.k, r.at.timestamp(), r.a.timestamp(), r.b.timestamp()) for r in join_intervals(moments, intervals, ["k"], "at", "a", "b", 60).collect())
    assert got == sorted((k, t, a, b) for t in range(0, 4000, 7) for k, a, b in spans if k == t % 2 and a <= t < b)


INCIDENT_LOG_REPORT_SQL = """
WITH lines AS (
  SELECT instance_id, ts, TRY_CAST(nullif(regexp_extract(split_part(text_payload, 'status=', 2), '^(\\d+)', 1), '') AS BIGINT) AS status
  FROM (SELECT DISTINCT * FROM log_entries WHERE resource_type = 'vm_instance' AND log_name = 'access' AND contains(text_payload, 'status='))
), l AS (SELECT instance_id, ts, CAST(status BETWEEN 500 AND 599 AS INT) AS bad FROM lines WHERE status IS NOT NULL)
SELECT instance_id, opened_at, closed_at,
       (SELECT count(*) FROM l WHERE l.instance_id = i.instance_id AND ts >= opened_at AND ts < closed_at) AS requests,
       (SELECT coalesce(sum(bad), 0) FROM l WHERE l.instance_id = i.instance_id AND ts >= opened_at AND ts < closed_at) AS server_errors,
       (SELECT avg(bad) FROM l WHERE l.instance_id = i.instance_id AND ts >= opened_at AND ts < closed_at) AS error_rate,
       (SELECT avg(bad) FROM l WHERE l.instance_id = i.instance_id
          AND NOT EXISTS (SELECT 1 FROM incidents o WHERE o.instance_id = l.instance_id AND ts >= o.opened_at AND ts < o.closed_at)) AS usual_error_rate
FROM incidents i
"""


def test_recommendations_of_a_small_shop(spark):
    """A product bought by everyone, repeated items, ties, and a shopper with nothing left to recommend."""
    items = [(1, 1, 10), (1, 1, 10), (1, 1, 11), (2, 2, 10), (2, 2, 12), (3, 3, 10), (4, 4, 13), (5, 5, 10), (5, 5, 11), (5, 5, 12)]
    table = spark.createDataFrame(items, "order_id long, user_id long, product_id long")
    got = [tuple(r) for r in recommendations.recommended_products(table).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 12, 3), (2, 1, 11, 3), (3, 1, 11, 2), (3, 2, 12, 2)]


def test_recommendations_shuffle_no_scores_of_single_purchases(spark, scratch_dir):
    """Blocks of any size and form give the rows of the SQL, and no join pairs purchases with links row by row."""
    row = F.col("id")
    items = spark.range(4000).select(F.floor(row / 3).alias("order_id"), F.floor(row / 9).alias("user_id"), F.pmod(F.xxhash64(row), F.lit(300)).alias("product_id"))
    items.write.parquet(os.path.join(scratch_dir, "order_items.parquet"))
    con, items = duck(scratch_dir), read_table(spark, scratch_dir, "order_items")
    for form in ({}, {"block_rows": 1500}, {"block_rows": 1500, "full_cells": 0}):
        got = recommendations.recommended_products(items, **form)
        assert_same(got, con, recommendations.PERSONALIZED_PRODUCTS_SQL)
        assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
