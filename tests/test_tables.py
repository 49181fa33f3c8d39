import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldstone.operators import snapshots
from fieldstone.operators.backups import Backups
from fieldstone.operators.constraints import (ColumnSpec, ConstraintViolation, TableSpec, create_table, import_rows,
                                              insert)
from fieldstone.operators.explore import Dimension, Explore, Join, Measure, View
from fieldstone.operators.models import roc_auc
from fieldstone.operators.aggregate_cache import refresh_aggregate
from fieldstone.plans import catalog
from fieldstone.sources.store import quote


def spec(name="Items"):
    return TableSpec(name, [ColumnSpec("Id", "bigint", False), ColumnSpec("Code", "varchar(3)"),
                            ColumnSpec("Note", "string")], ("Id",), "test")


def test_insert_is_all_or_nothing(spark):
    s = spec()
    create_table(spark, s)
    insert(spark, s, spark.createDataFrame([(1, "abc"), (2, "de")], "a long, b string"), ["Id", "Code"])
    bad_batches = [
        spark.createDataFrame([(3, "abcd")], "a long, b string"),          # too long
        spark.createDataFrame([(None, "x")], "a long, b string"),          # NULL key
        spark.createDataFrame([(4, "x"), (4, "y")], "a long, b string"),   # key twice in the batch
        spark.createDataFrame([(1, "x")], "a long, b string"),             # key already stored
    ]
    for batch in bad_batches:
        with pytest.raises(ConstraintViolation):
            insert(spark, s, batch, ["Id", "Code"])
    rows = sorted(tuple(r) for r in spark.table(quote(s.name)).collect())
    assert rows == [(1, "abc", None), (2, "de", None)]


def test_import_rejects_and_reruns(spark, scratch_dir):
    s = spec("Imported")
    create_table(spark, s)
    batch = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "b", "y"), (2, "c", "y"), (3, "long", "z"), (None, "d", "w")],
                                  "Id long, Code string, Note string")
    loaded, rejected = import_rows(spark, s, batch, scratch_dir + "/rejects")
    assert sorted(r.Id for r in loaded.collect()) == [1]
    assert rejected.count() == 4
    loaded, _ = import_rows(spark, s, batch, scratch_dir + "/rejects")
    assert loaded.count() == 1


def test_snapshot_restore_and_expiry(spark):
    df = spark.createDataFrame([(1, {"a": b"x"}), (2, None)], "k long, m map<string,binary>")
    snapshots.snapshot(spark, {"t": df}, "unit-snap", dt.timedelta(days=7))
    restored = snapshots.restore(spark, "unit-snap", "t", "t_restored")
    assert restored.count() == 2
    with pytest.raises(snapshots.SnapshotError):
        snapshots.restore(spark, "unit-snap", "t", "t_late", now=dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=8))
    assert not spark.catalog.tableExists("t_late")


def test_fanout_join_keeps_base_measures(spark):
    items = spark.createDataFrame([(1, 10, 5.0), (2, 10, 5.0), (3, 20, 7.0)], "id long, user_id long, price double")
    orders = spark.createDataFrame([(100, 10, 1.0), (101, 10, 2.0), (102, 20, 4.0)], "order_id long, user_id long, revenue double")
    users = spark.createDataFrame([(10, "CA"), (20, None)], "id long, state string")
    e = Explore(View("items", items, ("id",)),
                {"items": View("items", items, ("id",)), "users": View("users", users, ("id",)),
                 "orders": View("orders", orders, ("order_id",))},
                [Join("users", "items__user_id", "id"), Join("orders", "items__user_id", "user_id")],
                {"state": Dimension("state", F.col("users__state"), ("users__state",))},
                {"n": Measure("n", "count", "items"), "sales": Measure("sales", "sum", "items", F.col("items__price")),
                 "orders": Measure("orders", "count", "orders"),
                 "revenue": Measure("revenue", "sum", "orders", F.col("orders__revenue"))})
    assert e.mark_fanning() == ["orders"]
    got = sorted((r.state or "", r.n, r.sales, r.orders, r.revenue)
                 for r in e.query(["state"], ["n", "sales", "orders", "revenue"]).collect())
    assert got == [("", 1, 7.0, 1, 4.0), ("CA", 2, 10.0, 2, 3.0)]


def test_measures_of_joined_views_count_their_rows_once(spark):
    items = spark.createDataFrame([(1, 10, 5.0), (2, 10, 5.0), (3, 20, 7.0), (4, 99, 1.0)], "id long, user_id long, price double")
    users = spark.createDataFrame([(10, "CA", 30), (20, "CA", 40)], "id long, state string, age int")
    orders = spark.createDataFrame([(100, 10, "web", 1.0), (101, 10, "shop", 2.0), (102, 20, "web", 4.0)],
                                   "order_id long, user_id long, channel string, revenue double")
    e = Explore(View("items", items, ("id",)),
                {"items": View("items", items, ("id",)), "users": View("users", users, ("id",)),
                 "orders": View("orders", orders, ("order_id",))},
                [Join("users", "items__user_id", "id"), Join("orders", "items__user_id", "user_id", "one_to_many")],
                {"state": Dimension("state", F.col("users__state"), ("users__state",)),
                 "channel": Dimension("channel", F.col("orders__channel"), ("orders__channel",))},
                {"n": Measure("n", "count", "items"), "users": Measure("users", "count", "users"),
                 "age": Measure("age", "sum", "users", F.col("users__age")),
                 "revenue": Measure("revenue", "sum", "orders", F.col("orders__revenue"))})
    per_state = {r.state: (r.n, r.users, r.age) for r in e.query(["state"], ["n", "users", "age"]).collect()}
    assert per_state == {"CA": (3, 2, 70), None: (1, 0, None)}
    web = e.query(["state"], ["n", "users", "revenue"], {"orders__channel": "web"}).collect()
    assert [tuple(r) for r in web] == [("CA", 3, 2, 5.0)]
    per_channel = {r.channel: (r.n, r.revenue) for r in e.query(["channel"], ["n", "revenue"], {"users__age": 30}).collect()}
    assert per_channel == {"web": (2, 1.0), "shop": (2, 2.0)}


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1)], "s double, y int")
    # pairs (pos, neg): (0.4,0.1)=1, (0.4,0.4)=0.5, (0.8,0.1)=1, (0.8,0.4)=1 -> 3.5 / 4
    assert abs(roc_auc(df, "s", "y") - 0.875) < 1e-12


def test_aggregate_cache_reuses_until_stale(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "v long")

    t0 = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    first = refresh_aggregate(spark, "unit-cache", build, 7, dt.timedelta(hours=1), t0).first().v
    same = refresh_aggregate(spark, "unit-cache", build, 7, dt.timedelta(hours=1), t0 + dt.timedelta(minutes=59)).first().v
    old = refresh_aggregate(spark, "unit-cache", build, 7, dt.timedelta(hours=1), t0 + dt.timedelta(minutes=61)).first().v
    moved = refresh_aggregate(spark, "unit-cache", build, 8, dt.timedelta(hours=1), t0 + dt.timedelta(minutes=62)).first().v
    assert (first, same, old, moved) == (1, 1, 2, 3)


def test_snapshot_job_counts_both_tables(spark, sf_small):
    rows = catalog.snapshot_tables(spark, sf_small, "counted").collect()
    assert {r.table_name: r.row_count for r in rows} == {t: spark.read.parquet(f"{sf_small}/{t}.parquet").count() for t in ("order_items", "inventory_items")}
    assert all(r.expires_at - r.created_at == dt.timedelta(days=7) and r.checksum for r in rows)
    assert rows[0].asDict().keys() == {"table_name", "row_count", "created_at", "expires_at", "checksum"}


def test_backups_store_changed_chunks_only(spark):
    """A table that grows at its end; a repeated backup, a changed old row, deletions, and a lost chunk."""
    day = lambda k: dt.datetime(2026, 1, k, tzinfo=dt.timezone.utc)
    state = lambda n, changed=-1: spark.range(n).select("id", F.when(F.col("id") != changed, F.col("id") % 5).alias("v"))
    backups = Backups(spark, "unit", F.floor(F.col("id") / 10).cast("string"), dt.timedelta(days=2))
    assert [backups.back_up(state(35), day(1)), backups.back_up(state(35), day(1)), backups.back_up(state(45), day(2))] == [4, 0, 2]
    assert backups.back_up(state(45, changed=7), day(3)) == 1
    assert backups.delete_expired(day(3)) == [day(1)] and backups.delete_expired(day(3)) == []
    assert sorted(backups.kept()) == [day(2), day(3)]
    for night, want in ((2, state(45)), (3, state(45, changed=7))):
        assert sorted(map(tuple, backups.restore(day(night), "unit_restored").collect())) == sorted(map(tuple, want.collect()))
    chunks = {(r.run, r._chunk) for r in spark.read.parquet(f"{backups.root}/data").select("run", "_chunk").distinct().collect()}
    assert len(chunks) == 4 + 2 + 1 - 1  # the first night's last chunk was in no backup left
    with pytest.raises(snapshots.SnapshotError, match="no backup"):
        backups.restore(day(1), "unit_restored")
    assert backups.delete_expired(day(4)) == [day(2)]
    assert backups.restore(day(3), "unit_restored").count() == 45
