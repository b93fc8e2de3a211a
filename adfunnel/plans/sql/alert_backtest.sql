-- alert_backtest: DuckDB statement over the tables registered as views under their own names.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY
    (first_qualified_at IS NOT NULL)::INT + (priced_at IS NOT NULL)::INT + (first_assigned_at IS NOT NULL)::INT
      + (appointment_at IS NOT NULL)::INT + (closed_at IS NOT NULL)::INT DESC,
    closed_at DESC NULLS LAST, appointment_at DESC NULLS LAST, first_assigned_at DESC NULLS LAST, priced_at DESC NULLS LAST,
    first_qualified_at DESC NULLS LAST, created_at DESC NULLS LAST, campaign_tag DESC NULLS LAST, phone DESC NULLS LAST,
    email DESC NULLS LAST, utm_source DESC NULLS LAST, source_id DESC NULLS LAST, in_zone DESC NULLS LAST) AS rn FROM leads) WHERE rn = 1),
d AS (SELECT TRY_CAST(trim(lead_id) AS BIGINT) AS lead_id, bool_or(ask_price IS NOT NULL) AS priced,
    trim(arg_min(coalesce(ad, ''), (CASE WHEN ask_price IS NULL THEN 1 ELSE 0 END, deal_id))) AS ad
  FROM crm_deals WHERE regexp_full_match(trim(lead_id), '[0-9]+') GROUP BY 1),
q AS (SELECT created_at::DATE AS day, CASE WHEN regexp_matches(campaign_tag, '^FB.') THEN 'Meta' WHEN contains(campaign_tag, 'gdg') THEN 'Google Demand Gen'
      WHEN regexp_matches(campaign_tag, 'performance.max') THEN 'Google P Max'
      WHEN contains(campaign_tag, 'sem') OR regexp_matches(campaign_tag, '^bing.') THEN 'Google Search' ELSE 'Other' END AS channel,
    coalesce(nullif(d.ad, ''), '(no ad)') AS ad, NOT coalesce(d.priced, false) AS missing
  FROM l LEFT JOIN d USING (lead_id) WHERE campaign_tag IS NOT NULL AND NOT contains(lower(campaign_tag), 'pricecheck')
    AND NOT regexp_matches(campaign_tag, '^FB..*LeadAds')),
days AS (SELECT unnest(generate_series(DATE '2025-01-29', DATE '2026-05-01', INTERVAL 1 DAY))::DATE AS as_of),
a AS (SELECT as_of, channel, ad, count(*) FILTER (day >= as_of - 7) AS rl, count(*) FILTER (day >= as_of - 7 AND missing) AS rw,
    count(*) FILTER (day < as_of - 7) AS bl, count(*) FILTER (day < as_of - 7 AND missing) AS bw
  FROM days JOIN q ON day >= as_of - 28 AND day < as_of WHERE channel <> 'Other' GROUP BY ALL),
c AS (SELECT as_of, channel, sum(rl) AS crl, sum(rw) AS crw, sum(bl) AS cbl, sum(bw) AS cbw FROM a GROUP BY ALL),
f AS (SELECT 'channel' AS type, t AS threshold, channel, '' AS ad, as_of, 100.0::DOUBLE * crw / crl AS rate
  FROM c, unnest([3, 5, 8]) AS u(t) WHERE crl >= 50 AND cbl > 0 AND 100.0::DOUBLE * crw / crl - 100.0::DOUBLE * cbw / cbl >= t
  UNION ALL SELECT 'ad', t, channel, ad, as_of, 100.0::DOUBLE * rw / rl FROM a JOIN c USING (as_of, channel), unnest([30, 40, 50]) AS u(t)
  WHERE ad <> '(no ad)' AND rl >= 10 AND 100.0::DOUBLE * rw / rl >= greatest(t, coalesce(100.0::DOUBLE * cbw / nullif(cbl, 0), 0) + 20)
    AND 100.0::DOUBLE * rl / crl >= 5 AND 100.0::DOUBLE * rl / crl < 90
    AND (bl < 5 OR 100.0::DOUBLE * rl / crl - coalesce(100.0::DOUBLE * bl / nullif(cbl, 0), 0) >= 4
      OR coalesce(100.0::DOUBLE * rw / nullif(crw, 0), 0) >= 10)),
g AS (SELECT *, as_of - (row_number() OVER (PARTITION BY type, threshold, channel, ad ORDER BY as_of))::INT AS run FROM f)
SELECT type, threshold::INT AS threshold, channel, ad, count(*) AS alert_days, count(DISTINCT run) AS episodes, min(as_of) AS first_day,
  max(as_of) AS last_day, max(rate) AS peak_rate FROM g GROUP BY ALL
