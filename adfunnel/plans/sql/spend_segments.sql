-- spend_segments: DuckDB statement over the tables registered as views under their own names.
WITH dc AS (
  SELECT nullif(campaign_tag, '') AS campaign_tag, nullif(campaign, '') AS campaign, nullif(channel, '') AS channel,
         nullif(medium, '') AS medium, nullif(platform, '') AS platform, nullif(media, '') AS media
  FROM campaign_dict),
dk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY channel ASC NULLS FIRST, medium ASC NULLS FIRST,
      platform ASC NULLS FIRST, media ASC NULLS FIRST, campaign_tag ASC NULLS FIRST) AS rn
    FROM dc WHERE campaign IS NOT NULL AND (campaign_tag IS NOT NULL OR campaign IS NOT NULL)) WHERE rn = 1),
s AS (SELECT a.*, dk.channel AS d_channel, lower(a.campaign) AS n FROM ad_spend a LEFT JOIN dk ON dk.campaign = a.campaign
      WHERE a.day >= DATE '2025-01-01' AND a.day < DATE '2026-05-01')
SELECT day, CASE WHEN contains(n, 'reactivate') THEN 'Loop' WHEN d_channel = 'WEB' THEN 'Web' WHEN d_channel = 'BRAND' THEN 'Brand'
  WHEN d_channel = 'VALUATION' THEN 'Valuation' WHEN d_channel = 'LEAD FORMS' THEN 'Lead Forms' WHEN d_channel = 'LISTINGS' THEN 'Listings'
  WHEN acquisition_channel = 'Valuation' THEN 'Valuation' WHEN acquisition_channel = 'Lead Form' THEN 'Lead Forms'
  WHEN acquisition_channel = 'Web' THEN 'Web'
  WHEN regexp_matches(n, 'hmt|(^|[_-])hm([_-]|$)') THEN 'Valuation' WHEN regexp_matches(n, 'lead ?ads|lead ?form|lfr') THEN 'Lead Forms'
  WHEN regexp_matches(n, '_sem_|performance_max|conversion|youtube') THEN 'Web' ELSE 'Other' END AS segment,
  CAST(sum(spend) AS DECIMAL(38,4)) AS spend, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM s GROUP BY 1, 2
