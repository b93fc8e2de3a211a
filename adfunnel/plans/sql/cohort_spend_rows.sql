-- cohort_spend_rows: DuckDB statement over the tables registered as views under their own names.
WITH dc AS (
  SELECT nullif(campaign_tag, '') AS campaign_tag, nullif(campaign, '') AS campaign, nullif(channel, '') AS channel,
         nullif(medium, '') AS medium, nullif(platform, '') AS platform, nullif(media, '') AS media
  FROM campaign_dict),
dk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY channel ASC NULLS FIRST, medium ASC NULLS FIRST,
      platform ASC NULLS FIRST, media ASC NULLS FIRST, campaign_tag ASC NULLS FIRST) AS rn
    FROM dc WHERE campaign IS NOT NULL AND (campaign_tag IS NOT NULL OR campaign IS NOT NULL)) WHERE rn = 1),
s AS (
  SELECT a.*, dk.channel AS d_channel, dk.medium AS d_medium FROM ad_spend a LEFT JOIN dk ON dk.campaign = a.campaign
  WHERE a.day >= DATE '2025-01-01' AND a.day < DATE '2026-05-01' AND a.platform IN ('Google', 'Facebook', 'Bing'))
SELECT day, CAST(CASE d_channel WHEN 'WEB' THEN 3 WHEN 'VALUATION' THEN 7 WHEN 'LEAD FORMS' THEN 47 ELSE 0 END AS INT) AS source_id,
  platform, coalesce(nullif(campaign, ''), nullif(campaign_norm, ''), '(no campaign)') AS campaign,
  coalesce(nullif(d_medium, ''), '(no sub-source)') AS sub_source,
  sum(coalesce(impressions, 0))::BIGINT AS impressions, sum(coalesce(clicks, 0))::BIGINT AS clicks,
  CAST(round(sum(coalesce(spend, 0)), 2) AS DECIMAL(38,2)) AS spend
FROM s GROUP BY ALL
