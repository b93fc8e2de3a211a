"""Boundary cases of the classification cascades and number parsing."""

import datetime as dt

from pyspark.sql import functions as F

from adfunnel.functions.columns import pct_2dp
from adfunnel.functions.rules import legacy_channel, legacy_source, token_channel
from adfunnel.plans.channel import cost_verdict
from adfunnel.sources.json_feeds import latest_readings, parse_insights
from adfunnel.sources.sheets import locale_number


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_legacy_cascade_is_case_sensitive_like(spark):
    df = one_col(spark, ["FBX1", "fb_1", "FB_Web_LeadAds_1", "x_gdg_-gga-", "aw_sem_brand", "bing_x", None])
    got = {r.v: (r.c, r.s) for r in df.select("v", legacy_channel("v").alias("c"), legacy_source("v").alias("s")).collect()}
    assert got["FBX1"] == ("Meta", "Web")
    assert got["fb_1"][0] == "Other"
    assert got["FB_Web_LeadAds_1"] == ("Meta", "LeadForm")
    assert got["x_gdg_-gga-"][0] == "Google Demand Gen"
    assert got["aw_sem_brand"][0] == "Google Search"
    assert got["bing_x"][0] == "Google Search"
    assert got[None][0] == "Other"


def test_token_cascade_first_match(spark):
    df = one_col(spark, ["FBX1", "fb_1", "x_gdg_-gga-", "aw_sem_brand", "acme-tka-1", "aw_performanceXmax", "BING_1", None])
    rows = df.select("v", token_channel("v").alias("c"), token_channel("v", brand_first=True).alias("b")).collect()
    got = {r.v: (r.c, r.b) for r in rows}
    assert got["FBX1"][0] == "Other"
    assert got["fb_1"][0] == "Meta"
    assert got["x_gdg_-gga-"][0] == "Demand Gen"
    assert got["aw_sem_brand"] == ("Search", "Brand")
    assert got["acme-tka-1"][0] == "TikTok"
    assert got["aw_performanceXmax"][0] == "P Max"
    assert got["BING_1"][0] == "Search"
    assert got[None] == ("Other", "Other")


def test_locale_numbers(spark):
    df = one_col(spark, ["1.293,71", "1,293.71", "12,16", "449", " 7 ", "#N/A", "", None])
    got = [r.n for r in df.select(locale_number(F.col("v")).alias("n")).collect()]
    assert got == [1293.71, 1293.71, 12.16, 449.0, 7.0, None, None, None]


def test_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 32), (0, 5), (3, 0)], "p long, w long")
    got = [r.x for r in df.select(pct_2dp("p", "w").alias("x")).collect()]
    assert got == [12.5, 33.33, 66.67, 3.13, 0.0, None]


def test_cost_verdict_boundaries(spark):
    df = spark.createDataFrame([(71.99, 5), (72.0, 5), (91.0, 5), (91.01, 5), (10.0, 4), (None, 9)],
                               "c double, q long")
    got = [r.v for r in df.select(cost_verdict(F.col("c"), F.col("q"), 72, 91).alias("v")).collect()]
    assert got == ["success", "expected", "expected", "failure", None, None]


def test_insight_layouts_and_epochs(spark):
    # Made-up insight readings in the four layouts the platform has used.
    payloads = [
        ('{"campaign.id":"1","campaign.name":"n","metadata.readable_time":"2026-01-20",'
         '"campaign.spend":10.5,"campaign.clicks":3,"campaign.impressions":30}', "2026-01-21 10:00:00"),
        ('{"campaign":{"id":"1","name":"n","spend":"11.0","clicks":4,"impressions":40},'
         '"metadata":{"readable_time":"2026-01-21T00:00:00-06:00"}}', "2026-01-22 10:00:00"),
        ('{"campaign_id":"1","campaign_name":"n","spend":12,"clicks":5,"impressions":50,'
         '"readable_time":"1769061600"}', "2026-01-23 10:00:00"),
        ('{"campaign_id":"1","spend":"13","clicks":6,"impressions":60,"readable_time":"1769148000000"}',
         "2026-01-24 10:00:00"),
        ('{"campaign_id":"1","campaign_name":"n","spend":14,"date":"Jan 25, 2026"}', "2026-01-26 10:00:00"),
        ('{"campaign_id":"1","spend":"15","clicks":6', "2026-01-27 10:00:00"),
        ('{"campaign_id":"1","spend":"9","readable_time":"2026-01-20"}', "2026-01-20 09:00:00"),
    ]
    raw = spark.createDataFrame([(p, dt.datetime.fromisoformat(t)) for p, t in payloads],
                                "payload string, read_at timestamp")
    parsed = parse_insights(raw)
    days = sorted(r.day.isoformat() for r in parsed.collect())
    # Local midnights of 2026-01-22 and 2026-01-23 at UTC-6, as 10- and 13-digit epochs.
    assert days == ["2026-01-20", "2026-01-20", "2026-01-21", "2026-01-22", "2026-01-23", "2026-01-25"]
    latest = {r.day.isoformat(): r for r in latest_readings(parsed).collect()}
    assert float(latest["2026-01-20"].spend_local) == 10.5
    assert latest["2026-01-23"].campaign_name is None
