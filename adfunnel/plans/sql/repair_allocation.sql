-- repair_allocation: DuckDB statement over the tables registered as views under their own names.
WITH g AS (
  SELECT country, day, platform, campaign, bool_or(allocation_source IS NOT NULL) AS has_alloc,
    sum(CASE WHEN allocation_source IS NOT NULL THEN spend END) AS alloc_spend,
    sum(CASE WHEN allocation_source IS NULL THEN spend END) AS orig_spend,
    sum(clicks) sc, max(clicks) mc, sum(impressions) si, max(impressions) mi, count(*)::BIGINT AS rows
  FROM regional_spend GROUP BY ALL)
SELECT country, day, platform, campaign,
  CAST(CASE WHEN has_alloc THEN alloc_spend ELSE orig_spend END AS DECIMAL(38,4)) AS spend,
  CAST(CASE WHEN has_alloc THEN coalesce(orig_spend, 0) ELSE 0 END AS DECIMAL(38,4)) AS duplicate_spend,
  (CASE WHEN platform = 'Facebook' THEN sc ELSE mc END)::BIGINT AS clicks,
  (CASE WHEN platform = 'Facebook' THEN si ELSE mi END)::BIGINT AS impressions, rows
FROM g
