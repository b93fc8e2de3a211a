"""Completeness of spend on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adfunnel.operators import spend_checks

DAY = dt.date(2026, 4, 1)


def test_restated_campaign_days(spark):
    at = lambda day, hour: dt.datetime(2026, 4, day, hour, tzinfo=dt.timezone.utc)
    rows = [("a", DAY, at(2, 12), "10"), ("a", DAY, at(2, 12), "10"),  # the same reading twice
            ("a", DAY, at(3, 12), "12"), ("a", DAY, at(5, 3), "15"),  # 5 April 03:00 UTC is still the 4th at UTC-6
            ("a", DAY, at(9, 12), "15"), (None, DAY, at(2, 12), "0"), ("b", DAY, at(2, 12), None)]
    readings = spark.createDataFrame([(*r[:3], r[3] and Decimal(r[3])) for r in rows],
                                     "campaign_id string, day date, read_at timestamp, spend_local decimal(18,4)")
    got = {r.campaign_id: tuple(r)[2:] for r in spend_checks.insight_restatements(readings).collect()}
    assert got == {"a": (4, Decimal(10), Decimal(15), 2, 1.5, 3), None: (1, Decimal(0), Decimal(0), 0, None, 1)}


def test_newest_load_that_cannot_convert_is_set_aside(spark):
    load = lambda hour, rate: (DAY, "Meta ", "x", Decimal(100), rate and Decimal(rate), 1, None, dt.datetime(2026, 4, 2, hour))
    manual = spark.createDataFrame([load(1, "20"), load(2, None)],
                                   "day date, platform string, campaign string, spend_local decimal(38,9), fx_rate decimal(38,9), "
                                   "clicks long, impressions long, loaded_at timestamp")
    spend = spark.createDataFrame([], "day date, platform string, campaign string, spend decimal(18,4), clicks long, impressions long")
    newest = spend_checks.newest_loads(manual)
    assert spend_checks.unconvertible(newest).count() == 1
    assert spend_checks.complete_daily_spend(spend, newest).count() == 0
    first = spend_checks.complete_daily_spend(spend, manual.where("fx_rate is not null")).collect()
    assert [tuple(r) for r in first] == [(DAY, "meta", "x", Decimal(5), 1, 0, "manual")]


def test_nearest_key_is_one_edit_away(spark):
    spend = spark.createDataFrame([(DAY, n, Decimal(1)) for n in ["Brand MX", "brnd", "barnd", "ñ", "known"]],
                                  "day date, campaign string, spend decimal(18,4)")
    from adfunnel.operators.leads import LEAD_COLUMNS

    kinds = {"lead_id": "long", "source_id": "int", "in_zone": "boolean", "campaign_tag": "string", "phone": "string",
             "email": "string", "utm_source": "string"}
    leads = spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'timestamp_ntz')}" for c in LEAD_COLUMNS))
    keys = spark.createDataFrame([(None, k, None, None, None, None) for k in ["brand mx ", "Brand", "n", "known"]],
                                 "campaign_tag string, campaign string, channel string, medium string, platform string, media string")
    got = {r.name: r.near_key for r in spend_checks.unmapped_campaigns(spend, leads, keys).collect()}
    assert got == {"Brand MX": "brand mx ", "brnd": "Brand", "barnd": None, "ñ": "n"}
