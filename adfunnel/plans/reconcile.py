"""Spend reconciliation jobs over a folder of tables.

Defaults reproduce the regular checks: Mexico's regional table against the
trusted USD table for 2026 to date, and Colombia's NULL-spend audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import reconcile as rc
from adfunnel.sources.tables import Tables

COUNTRY = "México"
START, AS_OF = "2026-01-01", "2026-05-01"


def repair_allocation(spark: SparkSession, base: str) -> DataFrame:
    """One row per campaign-day of the regional table, duplicates' spend and copied clicks removed."""
    return rc.repair_allocation(Tables(spark, base).regional_spend)


def reconcile_monthly(spark: SparkSession, base: str, country=COUNTRY, start=START, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return rc.reconcile_monthly(t.regional_spend, t.ad_spend, country, start, as_of)


def reconcile_three_way(spark: SparkSession, base: str, country=COUNTRY, as_of=AS_OF,
                        cutoffs: dict | None = None) -> DataFrame:
    t = Tables(spark, base)
    return rc.reconcile_three_way(t.regional_spend, t.ad_spend, country, as_of, cutoffs)


def reconcile_repaired(spark: SparkSession, base: str, country=COUNTRY, start=START, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return rc.reconcile_repaired(t.regional_spend, t.ad_spend, country, start, as_of)


def reconcile_campaigns(spark: SparkSession, base: str, country=COUNTRY, month="2026-03",
                        platforms=("google", "bing", "tiktok")) -> DataFrame:
    t = Tables(spark, base)
    return rc.reconcile_campaigns(t.regional_spend, t.ad_spend, country, month, platforms)


def campaign_variances(spark: SparkSession, base: str, country=COUNTRY, start=START, end="2026-04-30",
                       platforms=("google", "bing", "tiktok"), total_tol: float = 50,
                       month_tol: float = 20) -> DataFrame:
    t = Tables(spark, base)
    return rc.campaign_variances(t.regional_spend, t.ad_spend, country, start, end, platforms, total_tol, month_tol)


def reconcile_daily(spark: SparkSession, base: str, campaign="FB_Web_Conv_MX_AlwaysOn", start="2026-04-01",
                    end="2026-04-30") -> DataFrame:
    t = Tables(spark, base)
    return rc.reconcile_daily(t.regional_spend, t.ad_spend, campaign, start, end)


def coverage_profile(spark: SparkSession, base: str, start=START) -> DataFrame:
    t = Tables(spark, base)
    return rc.coverage_profile(t.regional_spend, t.ad_spend, t.manual_spend, start)


def region_completeness(spark: SparkSession, base: str, country=COUNTRY, start="2026-04-01",
                        end="2026-04-30") -> DataFrame:
    return rc.region_completeness(Tables(spark, base).regional_spend, country, start, end)


def currency_audit(spark: SparkSession, base: str, country=COUNTRY, start=START, end="2026-04-30",
                   tol: float = 0.01, min_usd: float = 0.05) -> DataFrame:
    return rc.currency_audit(Tables(spark, base).regional_spend, country, start, end, tol, min_usd)


def missing_fx_audit(spark: SparkSession, base: str, country=COUNTRY) -> DataFrame:
    return rc.missing_fx_audit(Tables(spark, base).regional_spend, country)


def worst_duplicates(spark: SparkSession, base: str, country=COUNTRY, k: int = 5) -> DataFrame:
    return rc.worst_duplicates(Tables(spark, base).regional_spend, country, k)


def null_spend_audit(spark: SparkSession, base: str, country="Colombia") -> DataFrame:
    return rc.null_spend_audit(Tables(spark, base).regional_spend, country)


def allocation_summary(spark: SparkSession, base: str, country=COUNTRY, start="2026-04-01",
                       end="2026-04-30") -> DataFrame:
    return rc.allocation_summary(Tables(spark, base).regional_spend, country, start, end)


def acceptance_check(spark: SparkSession, base: str, tol: float = 0.005, first_month="2025-01",
                     last_month="2026-04") -> DataFrame:
    """Per (month, platform, measure) pass flags; ``operators.reconcile.accepted`` folds them to one verdict."""
    t = Tables(spark, base)
    return rc.acceptance_rows(t.regional_spend, t.platform_totals, tol, first_month, last_month)


def campaign_month_pivot(spark: SparkSession, base: str, platform="google",
                         months=("2026-01", "2026-02", "2026-03", "2026-04")) -> DataFrame:
    return rc.campaign_month_pivot(Tables(spark, base).ad_spend, platform, list(months))


def spend_to_cutoffs(spark: SparkSession, base: str, month="2026-04",
                     cutoffs=("2026-04-22", "2026-04-30")) -> DataFrame:
    return rc.spend_to_cutoffs(Tables(spark, base).ad_spend, month, list(cutoffs))


def acceptance_verdict(spark: SparkSession, base: str, tol: float = 0.005, first_month="2025-01",
                       last_month="2026-04") -> DataFrame:
    """One row: whether the repaired regional table is accepted, with the number of checks and failures."""
    from pyspark.sql import functions as F

    rows = acceptance_check(spark, base, tol, first_month, last_month)
    return rows.agg(F.count("*").alias("checks"), F.count_if(~F.col("pass")).alias("failures")).select(
        (F.col("failures") == 0).alias("accepted"), F.col("checks").cast("long"), F.col("failures").cast("long"))
