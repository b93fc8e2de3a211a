"""Invariants that must hold on any tables: conservation, identities, partitioning independence."""

import decimal
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfunnel.functions.columns import pct_2dp
from adfunnel.operators.reconcile import repair_allocation
from adfunnel.plans import cohort, flagship, quality
from adfunnel.sources.tables import Tables


def test_flagship_conserves_spend(spark, root):
    base = os.path.join(root, "sf0.01")
    report = flagship.paid_media_daily(spark, base)
    groups = report.count()
    got = report.agg(F.sum("spend")).first()[0]
    spend = Tables(spark, base).ad_spend.where((F.col("day") >= "2025-01-01") & (F.col("day") < "2026-05-01"))
    want = spend.agg(F.sum("spend")).first()[0]
    # Each report row rounds its own sum to cents.
    assert abs(got - want) <= decimal.Decimal("0.005") * groups


def test_cohort_report_keeps_both_halves_apart(spark, root):
    base = os.path.join(root, "odd")
    rep = cohort.paid_media_cohort(spark, base)
    mixed = rep.where((F.col("spend") != 0) & (F.col("created") > 0)).count()
    assert mixed == 0
    assert rep.count() == cohort.cohort_spend_rows(spark, base).count() + cohort.cohort_lead_rows(spark, base).count()


def test_quality_counts_add_up(spark, root):
    q = quality.quality_by_ad(spark, os.path.join(root, "odd"))
    assert q.where(F.col("with_price") + F.col("without_price") != F.col("leads")).count() == 0
    assert q.where((F.col("pct_without_price") < 0) | (F.col("pct_without_price") > 100)).count() == 0


def test_repair_law(spark, root):
    regional = Tables(spark, os.path.join(root, "odd")).regional_spend
    rep = repair_allocation(regional)
    raw = regional.groupBy("country", "day", "platform", "campaign").agg(
        F.sum("spend").alias("raw"), F.count_if(F.col("spend").isNull()).alias("nulls"))
    j = rep.join(raw, ["country", "day", "platform", "campaign"])
    bad = j.where((F.col("nulls") == 0) & (F.col("raw") - F.col("duplicate_spend") != F.col("spend")))
    assert bad.count() == 0
    assert rep.count() == raw.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, root):
    base = os.path.join(root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = quality.quality_by_ad(spark, base).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = quality.quality_by_ad(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=50))
def test_pct_matches_exact_half_up(spark, pairs):
    rows = [(min(p, w), w) for p, w in pairs]
    df = spark.createDataFrame(rows, "p long, w long")
    got = [r.x for r in df.select(pct_2dp("p", "w").alias("x")).collect()]
    want = [float((decimal.Decimal(100 * p) / decimal.Decimal(w)).quantize(decimal.Decimal("0.01"),
                                                                          rounding=decimal.ROUND_HALF_UP))
            for p, w in rows]
    assert got == want
