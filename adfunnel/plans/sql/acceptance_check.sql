-- acceptance_check: DuckDB statement over the tables registered as views under their own names.
WITH g AS (
  SELECT country, day, platform, campaign, bool_or(allocation_source IS NOT NULL) AS has_alloc,
    sum(CASE WHEN allocation_source IS NOT NULL THEN spend END) AS a, sum(CASE WHEN allocation_source IS NULL THEN spend END) AS o,
    sum(clicks) sc, max(clicks) mc, sum(impressions) si, max(impressions) mi FROM regional_spend GROUP BY 1, 2, 3, 4),
rep AS (SELECT day, platform, CASE WHEN has_alloc THEN a ELSE o END AS spend, CASE WHEN platform = 'Facebook' THEN sc ELSE mc END AS clicks,
          CASE WHEN platform = 'Facebook' THEN si ELSE mi END AS impressions FROM g),
c AS (SELECT strftime(day, '%Y-%m') AS month, CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, sum(spend)::DOUBLE AS spend, sum(clicks)::DOUBLE AS clicks,
        sum(impressions)::DOUBLE AS impressions FROM rep WHERE strftime(day, '%Y-%m') BETWEEN '2025-01' AND '2026-04' GROUP BY 1, 2),
r AS (SELECT month, CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, sum(spend)::DOUBLE AS spend, sum(clicks)::DOUBLE AS clicks, sum(impressions)::DOUBLE AS impressions
      FROM platform_totals WHERE month BETWEEN '2025-01' AND '2026-04' GROUP BY 1, 2),
cl AS (SELECT month, platform, 'spend' AS measure, spend AS v FROM c UNION ALL SELECT month, platform, 'clicks', clicks FROM c
       UNION ALL SELECT month, platform, 'impressions', impressions FROM c),
rl AS (SELECT month, platform, 'spend' AS measure, spend AS v FROM r UNION ALL SELECT month, platform, 'clicks', clicks FROM r
       UNION ALL SELECT month, platform, 'impressions', impressions FROM r),
j AS (SELECT month, platform, measure, cl.v AS candidate, rl.v AS reference FROM cl FULL JOIN rl USING (month, platform, measure))
SELECT month, platform, measure, candidate, reference,
  CASE WHEN reference IS NULL OR reference = 0 THEN NULL ELSE candidate / reference - 1 END AS rel_gap,
  coalesce(abs(CASE WHEN reference IS NULL OR reference = 0 THEN NULL ELSE candidate / reference - 1 END) <= 0.005, false) AS pass
FROM j
