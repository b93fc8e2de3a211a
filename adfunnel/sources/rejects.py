"""Values that loading reads as zero or drops, each with its place and the reason.

A value is 'empty' where something was expected and nothing stands, and 'invalid'
where the text can't be read. The readings follow the loads in ``sheets`` and ``json_feeds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.sources.json_feeds import insight_amount, read_payloads
from adfunnel.sources.sheets import (EXPERIMENT_COUNTS, QUALITY_SHEETS, experiment_day, locale_number, plain_number, quality_day,
                                     sheet_records)

_COLUMNS = ["feed", "field", "reason", "place", "value"]


def _reason(text: Column, readable: Column) -> Column:
    """Why ``text`` can't be used, or NULL if it can."""
    return F.when(text.isNull() | (F.trim(text) == ""), "empty").when(~readable, "invalid")


def _from_sheets(cells: DataFrame, sheets: tuple[str, ...], numbers: list[str], day: Column, number) -> DataFrame:
    """Rows without a valid day, and the number cells of all others."""
    cells = cells.where(F.col("sheet").isin(*sheets))
    named = cells.where("row = 1").select("sheet", F.lower(F.trim("value")).alias("field")).distinct()
    records = sheet_records(cells, ["day", *numbers]).withColumn("ok", day.isNotNull())
    value = lambda name, reason: F.struct(F.lit(name).alias("field"), reason.alias("reason"), F.col(name).alias("value"))
    found = F.when(F.col("ok"), F.array(*[value(n, _reason(F.col(n), number(F.col(n)).isNotNull())) for n in numbers])).otherwise(
        F.array(value("day", F.lit("invalid"))))
    rows = records.select("sheet", "row", "ok", F.inline(found)).where(F.col("reason").isNotNull())
    rows = rows.join(named.withColumn("named", F.lit(True)), ["sheet", "field"], "left").where("named or not ok")
    return rows.select(F.col("sheet").alias("feed"), "field", "reason", F.concat(F.lit("row "), "row").alias("place"), "value")


def unreadable_values(cells: DataFrame, insights: DataFrame, deals: DataFrame) -> DataFrame:
    """(feed, field, reason, place, value) of the spreadsheet extracts, the ad platform's readings and the deals' lead ids."""
    quality = _from_sheets(cells, QUALITY_SHEETS, ["leads", "with_price", "without_price", "pct_without_price"], quality_day(), locale_number)
    experiment = _from_sheets(cells, ("experiment_csv",), ["spend", *EXPERIMENT_COUNTS], experiment_day(), plain_number)

    lead_id = F.col("lead_id")
    ids = deals.select(F.lit("crm_deals").alias("feed"), F.lit("lead_id").alias("field"),
                       _reason(lead_id, F.trim(lead_id).rlike("^[0-9]+$")).alias("reason"),
                       F.concat(F.lit("deal "), "deal_id").alias("place"), lead_id.alias("value"))

    reason, spend = lambda field, why: F.struct(F.lit(field).alias("field"), why.alias("reason")), F.col("spend")
    problem = (F.when(~F.col("is_object"), reason("payload", F.lit("invalid"))).when(F.col("day").isNull(), reason("day", F.lit("invalid")))
               .otherwise(reason("spend", _reason(spend, insight_amount("spend").isNotNull()))))
    readings = read_payloads(insights).select(F.lit("ad_insights").alias("feed"), problem.alias("p"), F.col("read_at").cast("string"), "payload").select(
        "feed", "p.field", "p.reason", F.concat(F.lit("read at "), "read_at").alias("place"), F.col("payload").alias("value"))

    found = quality.unionByName(experiment).unionByName(ids).unionByName(readings)
    return found.where(F.col("reason").isNotNull()).select(*_COLUMNS)
