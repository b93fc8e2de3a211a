-- alert_digest: DuckDB statement over the tables registered as views under their own names.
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
e(as_of) AS (VALUES (DATE '2026-05-01'), (DATE '2026-04-30')),
p AS (SELECT e.as_of, qa.*, qa.day >= e.as_of - 7 AS recent FROM qa JOIN e ON qa.day >= e.as_of - 28 AND qa.day < e.as_of
      WHERE qa.source = 'Web'),
ch AS (SELECT as_of, channel, sum(CASE WHEN recent THEN leads END) AS crl, sum(CASE WHEN recent THEN without_price END) AS crw,
         sum(CASE WHEN NOT recent THEN leads END) AS cbl, sum(CASE WHEN NOT recent THEN without_price END) AS cbw FROM p GROUP BY 1, 2),
drift AS (SELECT as_of, 'channel' AS type, channel, '' AS ad, 100.0 * coalesce(crw, 0) / nullif(coalesce(crl, 0), 0) AS recent_rate,
            100.0 * coalesce(cbw, 0) / nullif(coalesce(cbl, 0), 0) AS base_rate FROM ch
          WHERE coalesce(crl, 0) >= 50 AND coalesce(cbl, 0) > 0
            AND 100.0 * coalesce(crw, 0) / crl - 100.0 * coalesce(cbw, 0) / cbl >= 5),
ad AS (SELECT as_of, channel, ad, coalesce(sum(CASE WHEN recent THEN leads END), 0) AS rl,
         coalesce(sum(CASE WHEN recent THEN without_price END), 0) AS rw, coalesce(sum(CASE WHEN NOT recent THEN leads END), 0) AS bl
       FROM p GROUP BY 1, 2, 3),
j AS (SELECT ad.*, coalesce(100.0 * ch.cbw / nullif(ch.cbl, 0), 0) AS cbr, 100.0 * rw / nullif(rl, 0) AS recent_rate,
        coalesce(100.0 * rl / nullif(ch.crl, 0), 0) AS share, coalesce(100.0 * bl / nullif(ch.cbl, 0), 0) AS base_share,
        coalesce(100.0 * rw / nullif(ch.crw, 0), 0) AS contribution FROM ad JOIN ch USING (as_of, channel)),
ads AS (SELECT as_of, 'ad' AS type, channel, ad, recent_rate, CAST(NULL AS DOUBLE) AS base_rate FROM j
        WHERE ad <> '(no ad)' AND rl >= 10 AND recent_rate >= greatest(40, cbr + 20) AND share >= 5 AND share < 90
          AND (bl < 5 OR share - base_share >= 4 OR contribution >= 10)),
cur AS (SELECT * FROM drift UNION ALL SELECT * FROM ads),
run AS (SELECT c.type, c.channel, c.ad, c.recent_rate, c.base_rate,
          NOT EXISTS (SELECT 1 FROM cur q WHERE q.as_of = c.as_of - 1 AND q.type = c.type AND q.channel = c.channel AND q.ad = c.ad) AS is_new
        FROM cur c WHERE c.as_of = DATE '2026-05-01'),
f(feed) AS (VALUES ('facebook'), ('google'), ('tiktok'), ('bing'), ('newchannel')),
l AS (SELECT lower(trim(platform)) AS feed, max(day) AS last_day FROM ad_spend GROUP BY 1),
fr AS (SELECT bool_or(l.last_day IS NULL OR l.last_day < DATE '2026-05-01' - 1) AS stale FROM f LEFT JOIN l USING (feed)),
a AS (SELECT count(*)::BIGINT AS alerts, coalesce(count_if(is_new), 0)::BIGINT AS new_alerts,
        coalesce(list_sort(list_distinct(list(channel))), []) AS channels FROM run)
SELECT DATE '2026-05-01' AS as_of, alerts, new_alerts, stale, channels,
  (false OR stale OR new_alerts > 0 OR (dayofweek(DATE '2026-05-01') = 1 AND alerts > 0)) AS notify FROM a, fr
