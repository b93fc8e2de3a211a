-- reconcile_campaigns: DuckDB statement over the tables registered as views under their own names.
WITH c AS (
  SELECT CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, campaign, sum(spend) AS cs, sum(clicks)::BIGINT AS cc, count(*)::BIGINT AS cr,
    count(DISTINCT region)::BIGINT AS regions, string_agg(DISTINCT product, ',' ORDER BY product) AS products
  FROM regional_spend WHERE country = 'México' AND strftime(day, '%Y-%m') = '2026-03' GROUP BY 1, 2),
t AS (SELECT CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, campaign, sum(spend) AS ts, sum(clicks)::BIGINT AS tc, count(*)::BIGINT AS tr FROM ad_spend
      WHERE strftime(day, '%Y-%m') = '2026-03' AND campaign IN (SELECT campaign FROM regional_spend WHERE country = 'México') GROUP BY 1, 2)
SELECT platform, campaign, products, CAST(ts AS DECIMAL(38,4)) AS trusted_spend, CAST(cs AS DECIMAL(38,4)) AS candidate_spend,
  tc AS trusted_clicks, cc AS candidate_clicks, tr AS trusted_rows, cr AS candidate_rows, regions
FROM t FULL JOIN c USING (platform, campaign) WHERE platform IN ('google', 'bing', 'tiktok')
