-- ad_contribution_alerts: DuckDB statement over the tables registered as views under their own names.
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
p AS (SELECT *, day >= DATE '2026-05-01' - 7 AND day < DATE '2026-05-01' AS recent,
        day >= DATE '2026-05-01' - 28 AND day < DATE '2026-05-01' - 7 AS base FROM qa WHERE source = 'Web'),
ch AS (SELECT channel, sum(CASE WHEN recent THEN leads END) AS crl, sum(CASE WHEN recent THEN without_price END) AS crw,
         sum(CASE WHEN base THEN leads END) AS cbl, sum(CASE WHEN base THEN without_price END) AS cbw FROM p GROUP BY 1),
ad AS (SELECT channel, ad, coalesce(sum(CASE WHEN recent THEN leads END), 0) AS rl, coalesce(sum(CASE WHEN recent THEN without_price END), 0) AS rw,
         coalesce(sum(CASE WHEN base THEN leads END), 0) AS bl FROM p WHERE recent OR base GROUP BY 1, 2),
cm AS (SELECT channel, ad, campaign, sum(leads) AS n FROM p WHERE recent GROUP BY 1, 2, 3),
top AS (SELECT channel, ad, first(campaign ORDER BY n DESC, campaign ASC) AS campaign FROM cm GROUP BY 1, 2),
j AS (SELECT ad.*, top.campaign, coalesce(100.0 * ch.cbw / nullif(ch.cbl, 0), 0) AS cbr,
        100.0 * rw / nullif(rl, 0) AS recent_rate, coalesce(100.0 * rl / nullif(ch.crl, 0), 0) AS share,
        coalesce(100.0 * bl / nullif(ch.cbl, 0), 0) AS base_share, coalesce(100.0 * rw / nullif(ch.crw, 0), 0) AS contribution
      FROM ad JOIN ch USING (channel) LEFT JOIN top USING (channel, ad))
SELECT channel, ad, campaign, rl::BIGINT AS recent_leads, recent_rate, share, base_share, contribution, bl < 5 AS is_new FROM j
WHERE ad <> '(no ad)' AND rl >= 10 AND recent_rate >= greatest(40, cbr + 20) AND share >= 5 AND share < 90
  AND (bl < 5 OR share - base_share >= 4 OR contribution >= 10)
