"""Physical-plan checks: built-in expressions only, no cartesian products, pushed-down date filters."""

import os

import pytest

from adfunnel.plans import channel, cohort, experiment, flagship, leads, quality, reconcile, spend

REPORTS = [
    flagship.paid_media_daily, cohort.paid_media_cohort, spend.period_kpis, spend.spend_segments,
    quality.quality_by_ad, quality.quality_by_channel, quality.channel_series, quality.ad_contribution_alerts,
    quality.channel_drift_alerts, quality.spike_alerts, channel.channel_benchmark, channel.channel_cohort_series,
    channel.channel_scorecard, channel.channel_evaluation, channel.platform_funnel, experiment.experiment_daily,
    experiment.experiment_readout, leads.repeat_leads, leads.same_weekday_baseline, leads.stage_lag,
    reconcile.reconcile_three_way, reconcile.reconcile_monthly, reconcile.reconcile_repaired,
    reconcile.campaign_variances, reconcile.acceptance_check, reconcile.worst_duplicates,
    quality.channel_mix, quality.alert_digest, quality.best_worst_channel, reconcile.acceptance_verdict,
    flagship.targets_vs_actuals, channel.channel_cost_verdict,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda f: f.__name__)
def test_no_python_udf_and_no_cartesian(spark, root, job):
    p = plan_of(job(spark, os.path.join(root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in p, node


def test_dictionary_is_broadcast_and_dates_reach_the_scan(spark, root):
    p = plan_of(flagship.paid_media_daily(spark, os.path.join(root, "sf0.01")))
    assert "BroadcastHashJoin" in p
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "ad_spend" in line]
    assert scans and all("GreaterThanOrEqual(day,2025-01-01)" in s and "LessThan(day,2026-05-01)" in s for s in scans)


def test_columns_are_pruned_at_the_scan(spark, root):
    p = plan_of(reconcile.reconcile_three_way(spark, os.path.join(root, "sf0.01")))
    regional = [line for line in p.splitlines() if "FileScan parquet" in line and "regional_spend" in line]
    assert regional
    for line in regional:
        schema = line.split("ReadSchema: struct<", 1)[1]
        assert "amount_cop" not in schema and "region_code" not in schema
