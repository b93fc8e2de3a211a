-- collapse_dictionary: DuckDB statement over the tables registered as views under their own names.
WITH dc AS (
  SELECT nullif(campaign_tag, '') AS campaign_tag, nullif(campaign, '') AS campaign, nullif(channel, '') AS channel,
         nullif(medium, '') AS medium, nullif(platform, '') AS platform, nullif(media, '') AS media
  FROM campaign_dict),
dk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_tag ORDER BY channel ASC NULLS FIRST, medium ASC NULLS FIRST,
      platform ASC NULLS FIRST, media ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
    FROM dc WHERE campaign_tag IS NOT NULL AND (campaign_tag IS NOT NULL OR campaign IS NOT NULL)) WHERE rn = 1)
SELECT campaign_tag AS key, campaign_tag, campaign, channel, medium, platform, media FROM dk
