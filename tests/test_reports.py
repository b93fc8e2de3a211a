"""Channel reports, streams and outputs on hand-made rows and on tables stored as folders."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.columns import decimal_ratio, in_months
from adfunnel.plans import channel, flagship
from adfunnel.sources.tables import SCHEMAS, Tables
from adfunnel.streaming import restatements, stage_counts


@pytest.fixture()
def tables(spark, scratch):
    """Write tables from dictionaries of the columns that matter; the others are null, absent tables empty."""

    def write(**rows):
        for name, schema in SCHEMAS.items():
            values = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
            spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_quotients_are_rounded_once(spark):
    row = spark.range(1).select(F.round(decimal_ratio(F.lit(Decimal("100014.9996")), F.lit(Decimal("100000"))) - 1, 4))
    assert row.first()[0] == Decimal("0.0001")


def test_scorecard_counts_the_newest_load(spark, tables):
    day, load = dt.date(2026, 1, 20), lambda h, spend: {
        "day": dt.date(2026, 1, 20), "campaign": "newchannel a", "spend_local": Decimal(spend), "fx_rate": Decimal(20),
        "loaded_at": dt.datetime(2026, 1, 21, h)}
    base = tables(manual_spend=[load(1, 200), load(2, 400)],
                  leads=[{"lead_id": 1, "created_at": dt.datetime(2026, 1, 20, 9), "campaign_tag": "newchannel a",
                          "appointment_at": dt.datetime(2026, 1, 22)}])
    row = channel.channel_scorecard(spark, base).where(F.col("day") == day).first()
    assert (row.spend, row.spend_source, row.appointments, row.cost_per_appointment) == (Decimal("20.0000"), "manual", 1, 20.0)


def test_evaluation_shows_the_trial_channel(spark, tables):
    base = tables(ad_spend=[{"day": dt.date(2026, 4, 1), "campaign": "NewChannel x", "spend": Decimal(100), "clicks": 50}],
                  leads=[{"lead_id": i, "created_at": dt.datetime(2026, 4, 1), "campaign_tag": "newchannel x", "source_id": 3} for i in (1, 2)],
                  assignments=[{"lead_id": 1, "day": dt.date(2026, 4, 2)}])
    rows = {r.channel: r for r in channel.channel_evaluation(spark, base).collect()}
    assert (rows["Trial"].cpl, rows["Trial"].cpla, rows["Trial"].assigned) == (50.0, 100.0, 1)
    assert rows["Trial"].needed_qualified_per_100_clicks == round(200 / 51, 2)


def test_daily_report_row_by_row(spark, tables):
    """One made-up lead per segment; the first passes every stage, each on a day of its own."""
    day = lambda d: dt.date(2026, 1, d)
    lead = lambda i, source, tag=None, **more: {
        "lead_id": i, "created_at": dt.datetime(2026, 1, 1, 9), "source_id": source, "campaign_tag": tag, **more}
    base = tables(
        campaign_dict=[
            {"campaign_tag": "web-a", "campaign": "Campaign A", "channel": "WEB", "medium": "Search Paid", "platform": "google",
             "media": "Paid"},
            {"campaign_tag": "val-a", "campaign": "Val A", "channel": "VALUATION", "platform": "FACEBOOK", "media": "Paid"},
            {"campaign_tag": "brand-a", "campaign": "Brand A", "channel": "BRAND"}],
        leads=[lead(1, 3, "web-a", priced_at=dt.datetime(2026, 1, 2), appointment_at=dt.datetime(2026, 1, 4)),
               lead(2, 3), lead(3, 7), lead(4, 47), lead(5, 39), lead(6, 35), lead(7, 46), lead(8, 3, "brand-a"), lead(9, 3),
               lead(10, 5), lead(11, 3, "val-a")],
        assignments=[{"lead_id": 1, "day": day(3), "country": "Mexico "}, {"lead_id": 2, "day": day(3), "country": "Colombia"}],
        status_log=[{"lead_id": 1, "changed_at": dt.datetime(2026, 1, 5), "status": "closed"},
                    {"lead_id": 2, "changed_at": dt.datetime(2026, 1, 5), "status": "lost"}],
        crm_deals=[{"deal_id": 1, "lead_id": "9", "utm_campaign": "x-Reactivate-1", "country": " MX "}],
        ad_spend=[{"day": day(1), "platform": "Google", "campaign": "Campaign A", "spend": Decimal("10.005"), "clicks": 3,
                   "impressions": 9}])
    search = ("Web Paid", "Search Paid", "Google", "Campaign A", "Paid")
    bare = ("(no platform)", "(no campaign)")
    no_spend, created = (Decimal("0.00"), 0, 0), (1, 0, 0, 0, 0)
    assert {tuple(r) for r in flagship.paid_media_daily(spark, base).collect()} == {
        (day(1), *search, *created, Decimal("10.01"), 9, 3),
        (day(2), *search, 0, 1, 0, 0, 0, *no_spend), (day(3), *search, 0, 0, 1, 0, 0, *no_spend),
        (day(4), *search, 0, 0, 0, 1, 0, *no_spend), (day(5), *search, 0, 0, 0, 0, 1, *no_spend),
        (day(1), "Web Direct", "Web Direct", *bare, "Organic", *created, *no_spend),
        (day(1), "Valuation Direct", "Valuation Direct", *bare, "Organic", *created, *no_spend),
        (day(1), "Lead Forms", "Lead Forms Paid", *bare, "Paid", *created, *no_spend),
        (day(1), "Brokers", "Other", *bare, "Organic", *created, *no_spend),
        (day(1), "Commercial", "Other", *bare, "Organic", *created, *no_spend),
        (day(1), "Listings", "Other", *bare, "Organic", *created, *no_spend),
        (day(1), "Loop", "Web Direct", *bare, "Organic", *created, *no_spend),
        (day(1), "Brand", "brand-a", "(no platform)", "Brand A", "Paid", *created, *no_spend),
        (day(1), "Valuation Paid", "val-a", "Facebook", "Val A", "Paid", *created, *no_spend)}


def test_months_become_day_bounds(spark):
    days = spark.sql("select explode(sequence(date'2025-11-30', date'2026-03-02')) as day")
    for first, last in (("2025-12", None), ("2025-12", "2026-02")):
        month = F.date_format("day", "yyyy-MM")
        assert days.where(in_months("day", first, last)).exceptAll(days.where(month.between(first, last or first))).isEmpty()
        assert days.where(month.between(first, last or first)).exceptAll(days.where(in_months("day", first, last))).isEmpty()


def test_platform_funnel_has_a_total_without_leads(spark, tables):
    assert [tuple(r) for r in channel.platform_funnel(spark, tables()).collect()] == [(None, 0, 0, 0, 0)]


def test_published_series_belongs_to_its_input(spark, root):
    large = channel.publish_event_series(spark, os.path.join(root, "sf0.01")).agg(F.sum("created")).first()[0]
    small = channel.publish_event_series(spark, os.path.join(root, "sf0.001"), min_rows=10**6)
    assert large and small.count() == 0


def test_streams_read_tables_stored_as_folders(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    for name in ("leads", "ad_insights"):
        getattr(Tables(spark, base), name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (stage_counts.stream_stage_counts, restatements.stream_spend_restatements):
        one, parts = (sorted(map(str, job(spark, b).collect())) for b in (base, scratch))
        assert one and one == parts


def test_missing_side_tables_are_warnings(spark, root, scratch):
    for name in SCHEMAS:
        if name not in ("sheet_cells", "fx_daily"):
            os.symlink(os.path.join(root, "sf0.001", f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    assert flagship.refresh_manifest(spark, scratch).first().warnings == ["fx", "targets"]
    assert flagship.paid_media_daily_refresh(spark, scratch, min_rows=1).count() > 0


def test_a_newest_load_without_a_rate_is_not_replaced_by_an_older_one(spark, tables):
    load = lambda h, rate: {"day": dt.date(2026, 1, 20), "campaign": "newchannel a", "spend_local": Decimal(2000), "fx_rate": rate,
                            "loaded_at": dt.datetime(2026, 1, 21, h)}
    base = tables(manual_spend=[load(1, Decimal(20)), load(2, None)])
    assert channel.channel_scorecard(spark, base).collect() == []


def test_targets_show_no_spend_for_a_month_without_a_rate(spark, tables):
    # A made-up plan of two months, of which only the first has an exchange rate.
    cells = [["", "", "From", "", "To", "Paid Web"], ["", "", "", "", "", "Target"], ["Monthly"],
             ["1", "", "2026-01-01", "", "2026-01-31", "10"], ["2", "", "2026-02-01", "", "2026-02-28", "10"]]
    spend = lambda month: {"day": dt.date(2026, month, 5), "campaign": "x_sem_x", "acquisition_channel": "Web", "spend": Decimal(7), "platform": "Google"}
    base = tables(ad_spend=[spend(1), spend(2)], fx_daily=[{"day": dt.date(2026, 1, 3), "rate": Decimal(20)}],
                  sheet_cells=[{"sheet": "plan_spend", "row": r + 1, "col": c + 1, "value": v} for r, row in enumerate(cells) for c, v in enumerate(row)])
    rows = {r.period_from.month: r.spend_actual_mxn for r in flagship.targets_vs_actuals(spark, base).collect()}
    assert rows == {1: 140, 2: None}


def test_typed_rates_stay_with_their_campaign(spark, scratch):
    from adfunnel.plans.spend import refresh_insight_spend
    from adfunnel.sources.sinks import publish_snapshot, read_published

    latest = spark.createDataFrame([(c, dt.date(2026, 2, d), c, Decimal(5), 1, 1, None) for c, d in (("a", 1), ("b", 1), ("b", 2))],
                                   restatements.READING_SCHEMA)
    refresh_insight_spend(latest, scratch + "/t")
    schema = spark.createDataFrame([], restatements.READING_SCHEMA + ", fx_rate decimal(38,9)").schema
    # Someone types a rate into one row; the next refresh no longer delivers the last day.
    typed = read_published(spark, scratch + "/t", schema).withColumn("fx_rate", F.when(F.col("campaign_id") == "a", 20).cast("decimal(38,9)"))
    publish_snapshot(typed, scratch + "/t")
    refresh_insight_spend(latest.where("day < '2026-02-02'"), scratch + "/t")
    assert {(r.campaign_id, r.fx_rate) for r in read_published(spark, scratch + "/t", schema).collect()} == {("a", Decimal(20)), ("b", None)}


def test_readouts_of_a_published_table_read_no_leads(spark, root):
    from adfunnel.plans import experiment

    base = os.path.join(root, "sf0.001")
    daily = experiment.experiment_daily_refresh(spark, base)
    for report in (experiment.experiment_readout, experiment.experiment_verdict, experiment.weekly_arm_rollup, experiment.cumulative_cost):
        got = report(spark, base, daily=daily)
        assert "leads.parquet" not in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, report(spark, base).collect()), key=repr)
