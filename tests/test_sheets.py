"""Spreadsheet-cell ingestion on small made-up sheets."""

import datetime as dt

import pytest

from adfunnel.sources.sheets import TooFewRows, ingest_experiment_extract, ingest_quality_extract, unpivot_targets


def cells(spark, sheet, rows):
    """rows: {row: {col: value}}; absent cells are simply left out."""
    data = [(sheet, r, c, v) for r, cols in rows.items() for c, v in cols.items()]
    return spark.createDataFrame(data, "sheet string, row int, col int, value string")


HEAD = {1: "day", 2: "arm", 3: "campaign", 4: "spend", 5: "impressions", 6: "clicks", 7: "leads"}


def test_experiment_candidate_choice_and_number_rules(spark):
    # Made-up extracts: a sign-in page, a header-only body, then the real extract.
    html = cells(spark, "experiment_html", {1: {1: "  <!DOCTYPE html><html><body>sign in</body></html>"}})
    empty = cells(spark, "experiment_empty", {1: HEAD})
    csv = cells(spark, "experiment_csv", {
        1: {c: f" {v.upper()} " for c, v in HEAD.items()},
        2: {1: "2026-04-03", 2: "A", 3: "camp_a", 4: "12.5", 5: "1234.0", 6: "NaN", 7: "7"},
        3: {1: "2026-04-03", 2: "B", 3: "camp_b", 4: "x", 5: "12.5", 7: ""},
        4: {1: "Total", 2: "", 4: "99"},
        5: {1: "3/04/2026", 2: "A"},
    })
    out = {r.arm: r for r in ingest_experiment_extract(html.unionByName(empty).unionByName(csv)).collect()}
    assert set(out) == {"A", "B"}
    a, b = out["A"], out["B"]
    assert a.candidate == "experiment_csv" and a.day == dt.date(2026, 4, 3)
    assert (a.spend, a.impressions, a.clicks, a.leads) == (12.5, 1234, 0, 7)
    assert (b.spend, b.impressions, b.clicks, b.leads) == (0.0, 0, 0, 0)


def test_no_usable_candidate_gives_no_rows(spark):
    html = cells(spark, "experiment_html", {1: {1: "<html>"}, 2: {1: "2026-04-03"}})
    empty = cells(spark, "experiment_empty", {1: HEAD})
    assert ingest_experiment_extract(html.unionByName(empty)).count() == 0


def test_quality_extract_dates_and_locale_numbers(spark):
    sheet = cells(spark, "quality_ads", {
        1: {1: " DAY", 2: "Channel", 3: "Source", 4: "Leads", 5: "With_Price", 6: "Without_Price",
            7: "Pct_Without_Price", 8: "Campaign", 9: "Ad"},
        2: {1: "1/04/2026", 2: "Meta", 3: "Web", 4: "1.293,71", 5: "#N/A", 6: "3", 7: "12,16", 8: "c ", 9: "ad_1"},
        3: {1: "27/03/2026", 2: "Meta", 4: "1,293.71", 7: "100"},
        4: {1: "", 2: "Meta", 4: "5"},
        5: {1: "31/02/2026", 4: "5"},
    })
    rows = {r.row: r for r in ingest_quality_extract(sheet).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].day == dt.date(2026, 4, 1) and rows[2].leads == 1293 and rows[2].with_price == 0
    assert rows[2].pct_without_price == 12.16 and rows[2].campaign == "c "
    assert rows[3].day == dt.date(2026, 3, 27) and rows[3].leads == 1293 and rows[3].source is None


def test_targets_sections_repeats_and_guard(spark):
    grid = {
        1: {7: "Paid Web", 10: "Brand"}, 2: {7: "Target", 8: "Target to date", 10: " Target "},
        3: {1: "Annual"},
        4: {3: "2026-01-01", 5: "2026-12-31", 7: "2552.3", 10: "TBD"},
        5: {1: "Bogus"},
        6: {3: "2026-02-01", 5: "2026-02-28", 7: "10"},
        7: {1: "Monthly"},
        8: {1: "8", 3: "2026-03-01", 5: "2026-03-31", 7: "10.5", 10: "0"},
        9: {3: "2026-03-01", 5: "2026-03-31", 7: "11.4", 8: "999"},
        10: {3: "2026-04-01", 5: "end of period", 7: "3"},
    }
    spend = cells(spark, "plan_spend", grid)
    assigned = cells(spark, "plan_assigned", {1: {7: "Paid Web"}, 2: {7: "Target"}, 3: {1: "Monthly"},
                                              4: {3: "2026-03-01", 5: "2026-03-31", 7: "40.5"}})
    out = {(r.period_type, r.period_from, r.segment): r for r in
           unpivot_targets(spend.unionByName(assigned), min_rows=1).collect()}
    assert set(out) == {("year", dt.date(2026, 1, 1), "Paid Web"), ("month", dt.date(2026, 3, 1), "Paid Web")}
    assert out[("year", dt.date(2026, 1, 1), "Paid Web")].spend_target == 2552300
    march = out[("month", dt.date(2026, 3, 1), "Paid Web")]
    assert (march.spend_target, march.assigned_target) == (11400, 41)
    with pytest.raises(TooFewRows):
        unpivot_targets(spend, min_rows=20)
