"""Cohort report: spend rows and lead-cohort rows by day, source, platform, campaign and sub-source.

The two halves stay separate rows (spend rows carry zero leads and lead rows
zero spend); the report is their zero-padded union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.columns import as_date, is_untagged, local_day
from adfunnel.functions.rules import CHANNEL_SOURCE_IDS, ZEROED_CHANNELS, untagged_sub_source
from adfunnel.operators.funnel import cohort_counts
from adfunnel.operators.leads import dedupe_leads
from adfunnel.operators.spend import cohort_spend_rows as _spend_rows
from adfunnel.operators.spend import lookup_dictionary
from adfunnel.sources.tables import Tables

START, AS_OF = "2025-01-01", "2026-05-01"
COHORT_SOURCES = (3, 7, 47)
REPORT_COLUMNS = ["day", "source_id", "platform", "campaign", "sub_source", "impressions", "clicks", "spend",
                  "created", "qualified", "assigned", "appointments", "closes"]
COUNT_COLUMNS = ["created", "qualified", "assigned", "appointments", "closes"]


def reattributed_source(tag: str = "campaign_tag", source: str = "source_id", channel: str = "d_channel",
                        zero_brand: bool = True):
    """Tagged leads take the native source of their dictionary channel; untagged keep theirs."""
    ch = F.col(channel)
    expr = F.when(is_untagged(tag), F.col(source))
    for name, sid in CHANNEL_SOURCE_IDS.items():
        expr = expr.when(ch == name, F.lit(sid))
    if zero_brand:
        expr = expr.when(ch.isin(*ZEROED_CHANNELS), F.lit(0))
    return expr.otherwise(F.col(source)).cast("int")


def lead_sub_source(tag: str = "campaign_tag", source: str = "source_id", medium: str = "d_medium",
                    untagged_default: str | None = None):
    """Untagged: a default by source; tagged: the dictionary medium when non-empty, else the raw tag."""
    m = F.col(medium)
    return (F.when(is_untagged(tag), untagged_sub_source(source, untagged_default))
            .when(m.isNull() | (m == ""), F.col(tag)).otherwise(m))


KEYS = ["day", "source_id", "platform", "campaign", "sub_source"]


def cohort_leads(leads: DataFrame, dictionary: DataFrame, start=START, as_of=AS_OF, sources=COHORT_SOURCES) -> DataFrame:
    """The deduplicated ``leads`` of the report with its keys: re-attributed through the dictionary, by creation day."""
    day = local_day("created_at")
    lds = leads.where((day >= as_date(start)) & (day < as_date(as_of)) & F.col("source_id").isin(*sources))
    j = lookup_dictionary(lds, dictionary, "campaign_tag", "campaign_tag")
    return j.select(day.alias("day"), reattributed_source().alias("source_id"),
                    F.col("d_platform").alias("platform"), F.col("d_campaign").alias("campaign"),
                    lead_sub_source().alias("sub_source"),
                    "first_qualified_at", "first_assigned_at", "appointment_at", "closed_at")


def reached_stages() -> dict:
    """What each count of the report counts: whether a lead ever reached a stage."""
    return {"created": F.lit(True),
            "qualified": F.col("first_qualified_at").isNotNull(),
            "assigned": F.col("first_assigned_at").isNotNull(),
            "appointments": F.col("appointment_at").isNotNull(),
            "closes": F.col("closed_at").isNotNull()}


def cohort_lead_rows_df(leads: DataFrame, dictionary: DataFrame, start=START, as_of=AS_OF,
                        sources=COHORT_SOURCES) -> DataFrame:
    """Lead half: deduplicated leads re-attributed through the dictionary, counted by creation day."""
    return cohort_counts(cohort_leads(dedupe_leads(leads), dictionary, start, as_of, sources), KEYS, reached_stages())


def cohort_report_df(spend_rows: DataFrame, lead_rows: DataFrame) -> DataFrame:
    """Zero-padded union of the two halves, in the report's column order."""
    s = spend_rows.select("day", "source_id", "platform", "campaign", "sub_source", "impressions", "clicks",
                          F.col("spend").cast("decimal(38,2)").alias("spend"),
                          *[F.lit(0).cast("long").alias(c) for c in COUNT_COLUMNS])
    le = lead_rows.select("day", "source_id", "platform", "campaign", "sub_source",
                          F.lit(0).cast("long").alias("impressions"), F.lit(0).cast("long").alias("clicks"),
                          F.lit(0).cast("decimal(38,2)").alias("spend"), *COUNT_COLUMNS)
    return s.unionByName(le)


# --- jobs over a folder of tables -------------------------------------------------------------

def cohort_spend_rows(spark: SparkSession, base: str, start=START, as_of=AS_OF) -> DataFrame:
    """Spend half of the cohort report over the tables in ``base``."""
    t = Tables(spark, base)
    return _spend_rows(t.ad_spend, t.campaign_dict, start, as_of)


def cohort_lead_rows(spark: SparkSession, base: str, start=START, as_of=AS_OF) -> DataFrame:
    """Lead half of the cohort report over the tables in ``base``."""
    t = Tables(spark, base)
    return cohort_lead_rows_df(t.leads, t.campaign_dict, start, as_of)


def paid_media_cohort(spark: SparkSession, base: str, start=START, as_of=AS_OF) -> DataFrame:
    """The whole cohort report: spend rows and lead rows, kept apart."""
    return cohort_report_df(cohort_spend_rows(spark, base, start, as_of),
                            cohort_lead_rows(spark, base, start, as_of))


def paid_media_cohort_feed(spark: SparkSession, base: str, feed_path: str | None = None,
                           start=START, as_of=AS_OF) -> DataFrame:
    """Cohort report exported as a JSON feed only when its content changed.

    Returns the feed's current rows. The feed goes to ``feed_path`` (default:
    the shared work folder).
    """
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import export_if_changed, read_published

    report = paid_media_cohort(spark, base, start, as_of)
    feed_path = feed_path or output_path(spark, base, "feeds", "paid_media_cohort")
    export_if_changed(report, feed_path)
    return read_published(spark, feed_path, report.schema, "json")
