"""Guarded publishing, change-gated export and idempotent upserts."""

import datetime as dt

from pyspark.sql import functions as F

from adfunnel.sources.sinks import export_if_changed, publish_snapshot, read_published, upsert_by_key, versions


def test_publish_guard_keeps_previous_copy(spark, scratch):
    good = spark.range(5).withColumnRenamed("id", "x")
    assert publish_snapshot(good, scratch + "/out", 1) == (True, 5)
    assert publish_snapshot(spark.range(2).withColumnRenamed("id", "x"), scratch + "/out", 3) == (False, 2)
    assert versions(spark, scratch + "/out") == [1]
    assert sorted(r.x for r in read_published(spark, scratch + "/out", good.schema).collect()) == list(range(5))


def test_export_writes_only_changes(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert export_if_changed(df, scratch + "/feed") == (True, 2)
    assert export_if_changed(df.orderBy(F.desc("k")), scratch + "/feed") == (False, 2)
    assert export_if_changed(df.where("k = 1"), scratch + "/feed") == (True, 1)
    assert versions(spark, scratch + "/feed") == [1, 2]


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    # Made-up hand-loaded spend batches: a day loaded twice with different amounts.
    schema = "day date, campaign string, spend double, loaded_at timestamp"
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    t1, t2, t3 = (dt.datetime(2026, 2, 3, h) for h in (1, 2, 3))
    b1 = spark.createDataFrame([(d1, "c", 1.0, t1), (d2, "c", 2.0, t1)], schema)
    b2 = spark.createDataFrame([(d1, "c", 10.0, t2)], schema)
    b3 = spark.createDataFrame([(d2, "c", 20.0, t3), (d2, "k", 5.0, t3)], schema)
    target = scratch + "/t"
    for b in (b1, b2, b3):
        upsert_by_key(b, target, ["day", "campaign"], "loaded_at")
    stored = spark.createDataFrame([], schema).schema
    first = sorted(tuple(r) for r in read_published(spark, target, stored).select("day", "campaign", "spend").collect())
    for b in (b2, b1, b3, b1):
        upsert_by_key(b, target, ["day", "campaign"], "loaded_at")
    again = sorted(tuple(r) for r in read_published(spark, target, stored).select("day", "campaign", "spend").collect())
    assert first == again == [(d1, "c", 10.0), (d2, "c", 20.0), (d2, "k", 5.0)]
    # Re-applying batches that change nothing publishes no new version; nothing earlier is removed.
    assert versions(spark, target) == [1, 2, 3]
