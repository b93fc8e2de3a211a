"""The approximate stage lags must stay within the promised rank error."""

import os

from pyspark.sql import functions as F

from adfunnel.functions.columns import local_day
from adfunnel.operators.leads import dedupe_leads
from adfunnel.plans.leads import stage_lag_approx
from adfunnel.sources.tables import Tables


def test_approx_percentiles_within_rank_bound(spark, root):
    base = os.path.join(root, "sf0.1")
    got = {r.campaign_tag: r for r in stage_lag_approx(spark, base).collect()}
    d = dedupe_leads(Tables(spark, base).leads).where(F.col("closed_at").isNotNull())
    lags = d.groupBy("campaign_tag").agg(
        F.sort_array(F.collect_list(F.datediff(local_day("closed_at"), local_day("created_at")))).alias("v"))
    for r in lags.collect():
        g = got[r.campaign_tag]
        n = len(r.v)
        assert g.n == n
        for q, val in ((0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, x in enumerate(r.v) if x == val]
            assert ranks, f"{val} is not an observed lag of {r.campaign_tag}"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
