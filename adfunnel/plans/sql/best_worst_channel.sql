-- best_worst_channel: DuckDB statement over the tables registered as views under their own names.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY
      ((first_qualified_at IS NOT NULL)::INT + (priced_at IS NOT NULL)::INT + (first_assigned_at IS NOT NULL)::INT
       + (appointment_at IS NOT NULL)::INT + (closed_at IS NOT NULL)::INT) DESC,
      closed_at DESC NULLS LAST, appointment_at DESC NULLS LAST, first_assigned_at DESC NULLS LAST,
      priced_at DESC NULLS LAST, first_qualified_at DESC NULLS LAST, created_at DESC NULLS LAST,
      campaign_tag DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, utm_source DESC NULLS LAST,
      source_id DESC NULLS LAST, in_zone DESC NULLS LAST) AS rn
    FROM leads) WHERE rn = 1),
flags AS (
  SELECT TRY_CAST(trim(lead_id) AS BIGINT) AS lid,
         bool_or(ask_price IS NOT NULL) AS priced,
         first(ad ORDER BY (ask_price IS NULL), deal_id) AS ad_raw
  FROM crm_deals WHERE regexp_full_match(trim(lead_id), '[0-9]+') AND TRY_CAST(trim(lead_id) AS BIGINT) IS NOT NULL
  GROUP BY 1),
fl AS (SELECT lid, priced, CASE WHEN trim(ad_raw) IS NULL OR trim(ad_raw) = '' THEN '(no ad)' ELSE trim(ad_raw) END AS ad
       FROM flags),
q AS (
  SELECT d.lead_id, CAST(d.created_at AS DATE) AS day, CASE WHEN campaign_tag LIKE 'FB_%' THEN 'Meta' WHEN campaign_tag LIKE '%gdg%' THEN 'Google Demand Gen'
         WHEN campaign_tag LIKE '%performance_max%' THEN 'Google P Max'
         WHEN campaign_tag LIKE '%sem%' OR campaign_tag LIKE 'bing_%' THEN 'Google Search' ELSE 'Other' END AS channel,
         CASE WHEN campaign_tag LIKE 'FB_%LeadAds%' THEN 'LeadForm' ELSE 'Web' END AS source,
         campaign_tag AS campaign, coalesce(fl.priced, false) AS priced, coalesce(fl.ad, '(no ad)') AS ad
  FROM d LEFT JOIN fl ON fl.lid = d.lead_id
  WHERE CAST(d.created_at AS DATE) BETWEEN DATE '2026-05-01' - 90 AND DATE '2026-05-01'
    AND campaign_tag IS NOT NULL AND NOT contains(lower(campaign_tag), 'pricecheck')),
qa AS (
  SELECT day, channel, source, campaign, ad, count(*)::BIGINT AS leads, count_if(priced)::BIGINT AS with_price,
         (count(*) - count_if(priced))::BIGINT AS without_price
  FROM q WHERE channel <> 'Other' GROUP BY ALL),
h AS (SELECT channel, round(100.0 * sum(without_price) / sum(leads), 2) AS pct FROM qa GROUP BY 1),
b AS (SELECT channel, pct FROM h ORDER BY pct ASC, channel ASC LIMIT 1),
w AS (SELECT channel, pct FROM h ORDER BY pct DESC, channel DESC LIMIT 1)
SELECT b.channel AS best_channel, b.pct AS best_pct, CASE WHEN w.pct > 30 THEN w.channel END AS worst_channel,
  CASE WHEN w.pct > 30 THEN w.pct END AS worst_pct FROM b, w
