"""Unreadable values, and the single parse of an insight payload."""

import datetime as dt
import os

from adfunnel.sources.json_feeds import latest_readings, parse_insights
from adfunnel.sources.rejects import unreadable_values
from adfunnel.sources.tables import SCHEMAS, Tables


def test_planted_cells_are_found_with_their_place(spark):
    # Made-up cells and readings with one fault each.
    sheet = [["Day ", "Leads", "With_Price"], ["3/4/2026", "0", "x1"], ["31/2/2026", "?", "2"], ["4/4/2026", None, "1.293,71"], ["5/4/2026", " ", "7"]]
    cells = spark.createDataFrame([("quality_ads", r + 1, c + 1, v) for r, row in enumerate(sheet) for c, v in enumerate(row) if v is not None],
                                  SCHEMAS["sheet_cells"])
    payloads = ['{"spend":1,"day":"2026-04-01"}', '{"spend":"n/a","day":"2026-04-01"}', '{"spend":null,"day":"2026-04-01"}', '{"day":"soon"}',
                '[1]', '{"spend":1', '{"campaign":{"spend":" "},"date":"Apr 3, 2026"}']
    insights = spark.createDataFrame([(dt.datetime(2026, 4, 2), p) for p in payloads], SCHEMAS["ad_insights"])
    deals = spark.createDataFrame([(i, v, None, None, None, None) for i, v in enumerate([" 12 ", "N/A", "", None, "12.0"])], SCHEMAS["crm_deals"])
    found = sorted(tuple(r)[:4] for r in unreadable_values(cells, insights, deals).collect())
    at = "read at 2026-04-02 00:00:00"
    assert found == sorted([
        ("quality_ads", "with_price", "invalid", "row 2"), ("quality_ads", "day", "invalid", "row 3"), ("quality_ads", "leads", "empty", "row 4"),
        ("quality_ads", "leads", "empty", "row 5"), ("ad_insights", "spend", "invalid", at), ("ad_insights", "spend", "empty", at),
        ("ad_insights", "spend", "empty", at), ("ad_insights", "day", "invalid", at), ("ad_insights", "payload", "invalid", at),
        ("ad_insights", "payload", "invalid", at), ("crm_deals", "lead_id", "invalid", "deal 1"), ("crm_deals", "lead_id", "empty", "deal 2"),
        ("crm_deals", "lead_id", "empty", "deal 3"), ("crm_deals", "lead_id", "invalid", "deal 4")])


def test_a_payload_is_parsed_once(spark, root):
    readings = latest_readings(parse_insights(Tables(spark, os.path.join(root, "sf0.001")).ad_insights))
    plan = readings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
