"""Merged sketches must keep their rank error against the sorted values, however the days are split."""

import os
import random

from pyspark.sql import functions as F

from adfunnel.operators.lag_sketches import ACCURACY, trailing_lags
from adfunnel.operators.leads import dedupe_leads
from adfunnel.plans.leads import sales_cycle_trend
from adfunnel.sources.tables import Tables


def off_by(lags: list[float], value: float, q: float) -> float:
    """Distance between rank q * n and the ranks, from 1, that ``value`` holds among ``lags``."""
    ranks = [i + 1 for i, lag in enumerate(sorted(lags)) if lag == value]
    return min(abs(rank - q * len(lags)) for rank in (ranks[0], ranks[-1], min(max(round(q * len(lags)), ranks[0]), ranks[-1])))


def test_trailing_quantiles_lie_near_the_exact_ones(spark, root):
    base = os.path.join(root, "sf0.1")
    leads = [(r.source_id, r.closed_at.date(), (r.closed_at.date() - r.first_qualified_at.date()).days) for r in
             dedupe_leads(Tables(spark, base).leads).where("closed_at is not null and first_qualified_at is not null").collect()]
    found = sales_cycle_trend(spark, base).collect()
    assert len(found) > 1000
    for row in random.Random(1).sample(found, 200):
        lags = [lag for source, day, lag in leads if source == row.source_id and 0 <= (row.day - day).days < 90]
        assert row.closes == len(lags)
        assert off_by(lags, row.p50, 0.5) <= 0.01 * len(lags) + 1
        assert off_by(lags, row.p90, 0.9) <= 0.01 * len(lags) + 1


def test_many_values_split_in_many_ways(spark):
    # One source's 300,000 made-up lags over 90 days.
    rows = spark.range(300_000).selectExpr("date_add(date'2026-01-01', cast(id % 90 as int)) day", "1 source_id", "hash(id) % 100003 lag")
    lags = [r.lag for r in rows.select("lag").collect()]
    for parts in (1, 7, 50):
        stored = rows.repartition(parts).groupBy("day", "source_id").agg(
            F.count("lag").alias("n"), F.kll_sketch_agg_bigint(F.col("lag").cast("long"), ACCURACY).alias("sketch"))
        row = trailing_lags(stored, "2026-03-31", "2026-03-31", 90, {"p50": 0.5, "p90": 0.9}).first()
        assert off_by(lags, row.p50, 0.5) <= 0.01 * len(lags) and off_by(lags, row.p90, 0.9) <= 0.01 * len(lags)
