"""Spend reconciliation and audits of the region-allocated spend table.

The regional table splits each campaign-day over metro areas. Some
campaign-days keep their unallocated original row beside the allocated rows
(a duplicate), and platforms without real regional data copy the
campaign-day's clicks onto every area row. The repair is one grouped
aggregate per campaign-day: a duplicate is an unallocated row in a group that
has allocated rows, so "has any allocated row" and the conditional sums are
computed in the same pass (no window, no second scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.columns import as_date, decimal_ratio, in_months, month_key, platform_key, sorted_join

# The platform whose regional rows carry real per-area clicks and impressions.
REGIONAL_CLICKS_PLATFORM = "Facebook"
CATCH_ALL_AREA = "Other areas"
MONEY = "decimal(38,4)"


def _sum0(pred: Column, value: str | Column) -> Column:
    """SUM(IF(pred, value, 0)): 0 when no row qualifies, NULL values ignored."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(pred, v).otherwise(F.lit(0)))


def repair_allocation(regional: DataFrame, keys=("country", "day", "platform", "campaign")) -> DataFrame:
    """One row per campaign-day without the kept original's spend and without copied clicks counted twice."""
    alloc = F.col("allocation_source").isNotNull()
    agg = regional.groupBy(*keys).agg(
        F.max(alloc).alias("_has_alloc"),
        F.sum(F.when(alloc, F.col("spend"))).alias("_alloc_spend"),
        F.sum(F.when(~alloc, F.col("spend"))).alias("_orig_spend"),
        F.sum("clicks").alias("_sum_clicks"), F.max("clicks").alias("_max_clicks"),
        F.sum("impressions").alias("_sum_imp"), F.max("impressions").alias("_max_imp"),
        F.count("*").alias("rows"))
    regional_clicks = F.col("platform") == REGIONAL_CLICKS_PLATFORM
    return agg.select(
        *keys,
        F.when(F.col("_has_alloc"), F.col("_alloc_spend")).otherwise(F.col("_orig_spend")).cast(MONEY).alias("spend"),
        F.when(F.col("_has_alloc"), F.coalesce("_orig_spend", F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
        .alias("duplicate_spend"),
        F.when(regional_clicks, F.col("_sum_clicks")).otherwise(F.col("_max_clicks")).cast("long").alias("clicks"),
        F.when(regional_clicks, F.col("_sum_imp")).otherwise(F.col("_max_imp")).cast("long").alias("impressions"),
        F.col("rows").cast("long"))


def kept_sums(regional: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Per campaign-day, each measure's sum as loaded (``all_*``) and without the kept original's part (``kept_*``)."""
    alloc = F.col("allocation_source").isNotNull()
    days = regional.groupBy("day", "platform", "campaign").agg(
        F.max(alloc).alias("_has_alloc"), F.max("clicks").alias("max_clicks"), F.count_if(~alloc).alias("unallocated_rows"),
        F.sum(F.when(~alloc, F.col("spend"))).alias("unallocated_spend"),
        *[F.sum(m).alias(f"all_{m}") for m in measures],
        *[F.sum(F.when(alloc, F.col(m))).alias(f"_alloc_{m}") for m in measures])
    kept = [F.when(F.col("_has_alloc"), F.col(f"_alloc_{m}")).otherwise(F.col(f"all_{m}")).alias(f"kept_{m}") for m in measures]
    return days.select("day", "platform", "campaign", "max_clicks", "unallocated_rows", "unallocated_spend",
                       *[f"all_{m}" for m in measures], *kept)


def of_country(trusted: DataFrame, regional_country: DataFrame) -> DataFrame:
    """Trusted rows whose campaign occurs in the country's regional rows (a semi-join on campaign)."""
    return trusted.join(regional_country.select("campaign").distinct(), "campaign", "left_semi")


def trusted_months(spend: DataFrame, regional_country: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Trusted sums per month and platform key over the country's campaigns.

    The rows are summed per campaign before the semi-join, so a campaign with a
    large share of all rows brings no more to it than any other.
    """
    sums = [F.sum(m).alias(m) for m in measures]
    per_campaign = spend.groupBy("campaign", month_key("day").alias("month"), platform_key("platform").alias("platform")).agg(*sums)
    return of_country(per_campaign, regional_country).groupBy("month", "platform").agg(*sums)


def reconcile_monthly(regional: DataFrame, spend: DataFrame, country: str, start, as_of) -> DataFrame:
    """Raw regional against trusted spend per month and platform key."""
    lo, hi = as_date(start), as_date(as_of)
    reg_c = regional.where(F.col("country") == country)
    cand = (reg_c.where((F.col("day") >= lo) & (F.col("day") < hi))
            .groupBy(month_key("day").alias("month"), platform_key("platform").alias("platform"))
            .agg(F.sum("spend").cast(MONEY).alias("candidate_spend"),
                 F.sum("clicks").cast("long").alias("candidate_clicks"),
                 F.sum("impressions").cast("long").alias("candidate_impressions"),
                 F.sum("amount_mxn").cast(MONEY).alias("candidate_mxn"),
                 F.sum("original_amount").cast(MONEY).alias("original_total"),
                 sorted_join("currency").alias("currencies")))
    trus = trusted_months(spend.where((F.col("day") >= lo) & (F.col("day") < hi)), reg_c,
                          ("spend", "clicks", "impressions")).select(
        "month", "platform", F.col("spend").cast(MONEY).alias("trusted_spend"), F.col("clicks").cast("long").alias("trusted_clicks"),
        F.col("impressions").cast("long").alias("trusted_impressions"))
    j = trus.join(cand, ["month", "platform"], "full")
    rel = F.round(decimal_ratio("candidate_spend", "trusted_spend") - 1, 4).cast("double")
    rate = F.round(decimal_ratio("candidate_mxn", "candidate_spend"), 2).cast("double")
    return j.select("month", "platform", "trusted_spend", "candidate_spend", rel.alias("rel_diff"),
                    "candidate_mxn", rate.alias("implied_rate"), "original_total", "currencies",
                    "trusted_clicks", "candidate_clicks", "trusted_impressions", "candidate_impressions")


def reconcile_three_way(regional: DataFrame, spend: DataFrame, country: str, as_of,
                        cutoffs: dict | None = None) -> DataFrame:
    """Trusted, raw and repaired regional spend plus the duplicated amount per month and platform key."""
    hi = as_date(as_of)
    reg_c = regional.where(F.col("country") == country)
    r = reg_c.where(F.col("day") < hi)
    if cutoffs:
        pk = platform_key("platform")
        limit = None
        for p, d in cutoffs.items():
            limit = F.when(pk == p, as_date(d)) if limit is None else limit.when(pk == p, as_date(d))
        r = r.where(F.col("day") <= F.coalesce(limit, F.date_sub(hi, 1)))
    # One aggregate per campaign-day carries both the raw sum and the duplicate's spend.
    alloc = F.col("allocation_source").isNotNull()
    cd = r.groupBy("day", "platform", "campaign").agg(
        F.max(alloc).alias("_has_alloc"), F.sum("spend").alias("_total"),
        F.sum(F.when(~alloc, F.col("spend"))).alias("_orig"))
    dup = F.when(F.col("_has_alloc"), F.coalesce("_orig", F.lit(0))).otherwise(F.lit(0))
    cand = cd.groupBy(month_key("day").alias("month"), platform_key("platform").alias("platform")).agg(
        F.sum("_total").alias("raw"), F.sum(dup).alias("duplicate"))
    trus = trusted_months(spend.where(F.col("day") < hi), reg_c, ("spend",)).withColumnRenamed("spend", "trusted")
    j = trus.join(cand, ["month", "platform"], "full")
    repaired = F.col("raw") - F.col("duplicate")
    return j.select("month", "platform", F.col("trusted").cast(MONEY), F.col("raw").cast(MONEY),
                    repaired.cast(MONEY).alias("repaired"), F.col("duplicate").cast(MONEY),
                    (F.col("raw") - F.col("trusted")).cast(MONEY).alias("diff_raw"),
                    (repaired - F.col("trusted")).cast(MONEY).alias("diff_repaired"))


def reconcile_repaired(regional: DataFrame, spend: DataFrame, country: str, start, as_of) -> DataFrame:
    """Repaired regional spend, MXN and clicks against trusted; clicks recovered from dropped originals."""
    lo, hi = as_date(start), as_date(as_of)
    reg_c = regional.where(F.col("country") == country)
    days = kept_sums(reg_c.where((F.col("day") >= lo) & (F.col("day") < hi)), ("spend", "amount_mxn", "clicks"))
    clicks = F.when(F.col("platform") == REGIONAL_CLICKS_PLATFORM, F.col("kept_clicks")).otherwise(F.col("max_clicks"))
    cand = days.groupBy(month_key("day").alias("month"), platform_key("platform").alias("platform")).agg(
        F.sum("kept_spend").cast(MONEY).alias("repaired_spend"), F.sum("kept_amount_mxn").cast(MONEY).alias("repaired_mxn"),
        F.sum(clicks).cast("long").alias("repaired_clicks"))
    trus = trusted_months(spend.where((F.col("day") >= lo) & (F.col("day") < hi)), reg_c, ("spend", "clicks")).select(
        "month", "platform", F.col("spend").cast(MONEY).alias("trusted_spend"), F.col("clicks").cast("long").alias("trusted_clicks"))
    j = trus.join(cand, ["month", "platform"], "full")
    rel = F.round(decimal_ratio("repaired_spend", "trusted_spend") - 1, 4).cast("double")
    return j.select("month", "platform", "trusted_spend", "repaired_spend", rel.alias("rel_diff"), "repaired_mxn",
                    "trusted_clicks", "repaired_clicks")


def reconcile_campaigns(regional: DataFrame, spend: DataFrame, country: str, month: str,
                        platforms=("google", "bing", "tiktok")) -> DataFrame:
    """Per-campaign regional against trusted figures for one month."""
    reg_c = regional.where(F.col("country") == country)
    cand = (reg_c.where(in_months("day", month))
            .groupBy(platform_key("platform").alias("platform"), "campaign")
            .agg(F.sum("spend").cast(MONEY).alias("candidate_spend"),
                 F.sum("clicks").cast("long").alias("candidate_clicks"),
                 F.count("*").alias("candidate_rows"), F.count_distinct("region").alias("regions"),
                 F.array_join(F.sort_array(F.collect_set("product")), ",").alias("products")))
    trus = of_country(spend.where(in_months("day", month))
                      .groupBy(platform_key("platform").alias("platform"), "campaign")
                      .agg(F.sum("spend").cast(MONEY).alias("trusted_spend"),
                           F.sum("clicks").cast("long").alias("trusted_clicks"), F.count("*").alias("trusted_rows")), reg_c)
    j = trus.join(cand, ["platform", "campaign"], "full").where(F.col("platform").isin(*platforms))
    return j.select("platform", "campaign", "products", "trusted_spend", "candidate_spend", "trusted_clicks",
                    "candidate_clicks", F.col("trusted_rows").cast("long"), F.col("candidate_rows").cast("long"),
                    F.col("regions").cast("long"))


def campaign_variances(regional: DataFrame, spend: DataFrame, country: str, start, end,
                       platforms=("google", "bing", "tiktok"), total_tol: float = 50,
                       month_tol: float = 20) -> DataFrame:
    """Campaigns whose repaired regional total is off from trusted, with the months that differ."""
    lo, hi = as_date(start), as_date(end)
    reg_c = regional.where(F.col("country") == country)
    pk = platform_key("platform")
    wanted = F.col("day").between(lo, hi) & pk.isin(*platforms)
    rep = (kept_sums(reg_c.where(wanted), ("spend",))
           .groupBy(pk.alias("platform"), "campaign", month_key("day").alias("month"))
           .agg(F.sum("kept_spend").alias("repaired")))
    act = of_country(spend.where(wanted).groupBy(pk.alias("platform"), "campaign", month_key("day").alias("month"))
                     .agg(F.sum("spend").alias("actual")), reg_c)
    j = act.join(rep, ["platform", "campaign", "month"], "full").select(
        "platform", "campaign", "month", F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce("repaired", F.lit(0)).alias("repaired"))
    d = F.col("repaired") - F.col("actual")
    item = F.when(F.abs(d) >= month_tol, F.struct(F.col("month"), F.round(d, 0).cast("long").alias("d")))
    g = j.groupBy("platform", "campaign").agg(
        F.sum("actual").alias("a"), F.sum("repaired").alias("r"), F.sum(d).alias("diff_exact"),
        F.sort_array(F.collect_list(item)).alias("_months"))
    text = F.transform("_months", lambda s: F.concat(F.substring(s["month"], 6, 2), F.lit(":"), s["d"].cast("string")))
    return (g.where(F.abs("diff_exact") >= total_tol)
            .select("platform", "campaign", F.round("a", 0).cast("long").alias("actual_total"),
                    F.round("r", 0).cast("long").alias("repaired_total"),
                    F.round("diff_exact", 0).cast("long").alias("diff"),
                    F.when(F.size("_months") > 0, F.array_join(text, " ")).alias("months")))


def reconcile_daily(regional: DataFrame, spend: DataFrame, campaign: str, start, end) -> DataFrame:
    """Daily regional against trusted spend for one campaign, with unallocated and catch-all parts."""
    lo, hi = as_date(start), as_date(end)
    r = regional.where((F.col("campaign") == campaign) & F.col("day").between(lo, hi))
    null_src = F.col("allocation_source").isNull()
    cand = r.groupBy("day").agg(
        F.sum("spend").alias("candidate_spend"), F.count("*").alias("rows"),
        sorted_join("allocation_source", null_as="NULL").alias("sources"),
        F.count_if(null_src).alias("null_source_rows"), _sum0(null_src, "spend").alias("null_source_spend"),
        _sum0(F.col("area") == CATCH_ALL_AREA, "spend").alias("catch_all_spend"))
    trus = (spend.where((F.col("campaign") == campaign) & F.col("day").between(lo, hi))
            .groupBy("day").agg(F.sum("spend").alias("trusted_spend")))
    j = trus.join(cand, "day", "full")
    return j.select("day", F.col("trusted_spend").cast(MONEY), F.col("candidate_spend").cast(MONEY),
                    F.round(decimal_ratio("candidate_spend", "trusted_spend"), 3).cast("double").alias("ratio"),
                    F.col("rows").cast("long"), "sources", F.col("null_source_rows").cast("long"),
                    F.col("null_source_spend").cast(MONEY), F.col("catch_all_spend").cast(MONEY),
                    (F.col("candidate_spend") - F.col("catch_all_spend")).cast(MONEY).alias("without_catch_all"))


def coverage_profile(regional: DataFrame, spend: DataFrame, manual: DataFrame, start) -> DataFrame:
    """Rows, first and last day and spend per table, country and platform, stacked with an origin tag."""
    lo = as_date(start)
    parts = [
        regional.where(F.col("day") >= lo).select(F.lit("regional").alias("origin"), "country", "platform", "day",
                                                  F.col("spend").cast("decimal(38,9)").alias("spend")),
        spend.where(F.col("day") >= lo).select(F.lit("trusted").alias("origin"), F.lit(None).cast("string")
                                               .alias("country"), "platform", "day",
                                               F.col("spend").cast("decimal(38,9)").alias("spend")),
        manual.where(F.col("day") >= lo).select(F.lit("manual").alias("origin"), F.lit(None).cast("string")
                                                .alias("country"), "platform", "day",
                                                F.col("spend_local").cast("decimal(38,9)").alias("spend")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("origin", "country", "platform").agg(
        F.count("*").alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("spend").cast("decimal(38,9)").alias("spend"))


def region_completeness(regional: DataFrame, country: str, start, end) -> DataFrame:
    """Per platform: rows lacking a region and the distinct regions, areas and allocation sources."""
    r = regional.where((F.col("country") == country) & F.col("day").between(as_date(start), as_date(end)))
    no_region = F.col("region").isNull() | (F.lower(F.trim("region")) == "unknown")
    return r.groupBy("platform").agg(
        F.count("*").alias("rows"), F.count_if(no_region).cast("long").alias("without_region"),
        F.count_distinct("region").alias("regions"), F.count_distinct("area").alias("areas"),
        sorted_join("allocation_source", null_as="NULL").alias("sources"))


def currency_audit(regional: DataFrame, country: str, start, end, tol: float = 0.01,
                   min_usd: float = 0.05) -> DataFrame:
    """Amount mismatches and implied rates per month and platform."""
    r = regional.where((F.col("country") == country) & F.col("day").between(as_date(start), as_date(end))
                       & (F.col("amount_usd") > min_usd))
    rate = decimal_ratio("amount_mxn", "amount_usd")
    return r.groupBy(month_key("day").alias("month"), "platform").agg(
        sorted_join("currency").alias("currencies"),
        F.count_if(F.abs(F.col("spend") - F.col("amount_usd")) > tol).cast("long").alias("spend_ne_usd"),
        F.count_if(F.abs(F.col("original_amount") - F.col("spend")) > tol).cast("long").alias("orig_ne_spend"),
        F.round(F.min(rate), 2).cast("double").alias("rate_min"),
        F.round(F.max(rate), 2).cast("double").alias("rate_max"),
        F.round(decimal_ratio(F.sum("amount_mxn"), F.sum(F.when(F.col("amount_mxn").isNotNull(), F.col("amount_usd")))),
                2).cast("double").alias("rate_weighted"),
        F.round(decimal_ratio(F.sum("original_amount"), F.sum("amount_mxn")), 3).cast("double").alias("orig_over_mxn"))


def missing_fx_audit(regional: DataFrame, country: str) -> DataFrame:
    """Monthly rows lacking currency conversions, the USD spend affected and its date span."""
    r = regional.where(F.col("country") == country)
    no_mxn = F.col("amount_mxn").isNull()
    return r.groupBy(month_key("day").alias("month")).agg(
        F.count("*").alias("rows"), F.count_if(no_mxn).cast("long").alias("mxn_null"),
        F.count_if(F.col("amount_cop").isNull()).cast("long").alias("cop_null"),
        _sum0(no_mxn, F.coalesce("spend", F.lit(0))).cast(MONEY).alias("usd_without_mxn"),
        F.min(F.when(no_mxn, F.col("day"))).alias("first_day"), F.max(F.when(no_mxn, F.col("day"))).alias("last_day"))


def worst_duplicates(regional: DataFrame, country: str, k: int = 5) -> DataFrame:
    """The k campaign-days with the most spend duplicated by a kept unallocated original (a top-k report)."""
    r = regional.where(F.col("country") == country)
    alloc = F.col("allocation_source").isNotNull()
    g = r.groupBy("day", "platform", "campaign").agg(
        F.max(alloc).alias("_has_alloc"),
        _sum0(alloc, "spend").alias("allocated_spend"), _sum0(~alloc, "spend").alias("duplicate_spend"),
        F.count_if(alloc).alias("allocated_rows"), F.max("clicks").alias("max_clicks"))
    top = (g.where(F.col("_has_alloc") & (F.col("duplicate_spend") > 0))
           .orderBy(F.col("duplicate_spend").desc(), "day", "platform", "campaign").limit(k))
    # Ranking k rows after the top-k cut; the window sees at most k rows.
    w = Window.orderBy(F.col("duplicate_spend").desc(), "day", "platform", "campaign")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "day", "platform", "campaign",
                      F.col("allocated_spend").cast(MONEY), F.col("duplicate_spend").cast(MONEY),
                      F.col("allocated_rows").cast("long"), F.col("max_clicks").cast("long"))


def null_spend_audit(regional: DataFrame, country: str) -> DataFrame:
    """Platform-months whose regional spend is NULL, with rows and clicks affected."""
    r = regional.where((F.col("country") == country) & F.col("spend").isNull())
    return r.groupBy("platform", month_key("day").alias("month")).agg(
        F.count("*").alias("rows"), F.min("day").alias("first_day"), F.sum("clicks").cast("long").alias("clicks"),
        F.count_if(F.col("original_amount").isNull()).cast("long").alias("null_original"),
        sorted_join("allocation_source", null_as="NULL").alias("sources"))


def allocation_summary(regional: DataFrame, country: str, start, end) -> DataFrame:
    """Raw against repaired regional spend per platform, with unallocated spend and MXN total."""
    days = kept_sums(regional.where((F.col("country") == country) & F.col("day").between(as_date(start), as_date(end))),
                     ("spend", "amount_mxn"))
    return days.groupBy("platform").agg(
        F.sum("all_spend").cast(MONEY).alias("raw"), F.sum("kept_spend").cast(MONEY).alias("repaired"),
        F.sum("unallocated_spend").cast(MONEY).alias("unallocated"),
        F.sum("unallocated_rows").cast("long").alias("unallocated_rows"), F.sum("all_amount_mxn").cast(MONEY).alias("mxn"))


def acceptance_rows(regional: DataFrame, platform_totals: DataFrame, tol: float = 0.005,
                    first_month: str = "2025-01", last_month: str = "2026-04") -> DataFrame:
    """Monthly repaired regional figures against the platforms' own, per measure, with a pass flag."""
    cand = (repair_allocation(regional.where(in_months("day", first_month, last_month)))
            .groupBy(month_key("day").alias("month"), platform_key("platform").alias("platform"))
            .agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
                 F.sum("impressions").alias("impressions")))
    ref = (platform_totals.where(F.col("month").between(first_month, last_month))
           .groupBy("month", platform_key("platform").alias("platform"))
           .agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
                F.sum("impressions").alias("impressions")))

    def longer(df: DataFrame, side: str) -> DataFrame:
        return df.select("month", "platform", F.inline(F.array(*[
            F.struct(F.lit(x).alias("measure"), F.col(x).cast("double").alias(side))
            for x in ("spend", "clicks", "impressions")])))

    j = longer(cand, "candidate").join(longer(ref, "reference"), ["month", "platform", "measure"], "full")
    gap = F.when(F.col("reference").isNull() | (F.col("reference") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("candidate") / F.col("reference") - 1)
    return j.select("month", "platform", "measure", "candidate", "reference", gap.alias("rel_gap"),
                    (gap.isNotNull() & (F.abs(gap) <= tol)).alias("pass"))


def accepted(rows: DataFrame) -> bool:
    """True when every acceptance row passes (one aggregate, one boolean to the driver)."""
    return bool(rows.agg(F.coalesce(F.min(F.col("pass").cast("int")), F.lit(1))).first()[0] == 1)


def campaign_month_pivot(spend: DataFrame, platform: str, months: list[str]) -> DataFrame:
    """One spend column per month (integers, 0 when none) plus first and last active day per campaign."""
    m = month_key("day")
    rows = spend.where((platform_key("platform") == platform) & in_months("day", min(months), max(months)) & m.isin(*months))
    cols = [F.round(_sum0(m == mo, "spend"), 0).cast("long").alias(f"m{i + 1:02d}") for i, mo in enumerate(months)]
    return rows.groupBy("campaign").agg(*cols, F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def spend_to_cutoffs(spend: DataFrame, month: str, cutoffs: list) -> DataFrame:
    """Trusted spend per platform key up to each cutoff day of a month."""
    rows = spend.where(in_months("day", month))
    ordinals = ["first", "second", "third", "fourth"]
    names = [f"to_{ordinals[i] if i < len(ordinals) else i + 1}" for i in range(len(cutoffs))]
    cols = [F.round(_sum0(F.col("day") <= as_date(c), "spend"), 0).cast("long").alias(names[i])
            for i, c in enumerate(cutoffs)]
    return rows.groupBy(platform_key("platform").alias("platform")).agg(*cols)
