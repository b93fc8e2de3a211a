"""Stores: atomic commits, days that keep their files, and lead tables in buckets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from adfunnel.operators.leads import dedupe_leads, lead_milestones
from adfunnel.operators.maturity import cohort_maturity
from adfunnel.sources.sinks import export_if_changed, versions

DAY = [dt.date(2026, 2, d) for d in range(1, 4)]
SPEND = "day date, campaign string, spend double, loaded_at int"


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_feed_changes_when_a_row_is_altered_or_repeated(spark, scratch):
    rows = spark.createDataFrame([(1, "a", None), (2, None, "b"), (2, None, "b")], "k int, v string, w string")
    altered = [rows.union(rows.limit(1)), rows.select("k", F.col("w").alias("v"), F.col("v").alias("w")), rows.where("k = 1"), rows.limit(0)]
    assert export_if_changed(rows, scratch + "/feed")[0]
    assert export_if_changed(rows.orderBy(F.desc("k")), scratch + "/feed") == (False, 3)
    for other in altered:
        assert export_if_changed(other, scratch + "/feed")[0]
    assert versions(spark, scratch + "/feed") == [1, 2, 3, 4, 5]
