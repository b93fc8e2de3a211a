-- campaign_variances: DuckDB statement over the tables registered as views under their own names.
WITH r AS (SELECT *, count_if(allocation_source IS NOT NULL) OVER (PARTITION BY day, platform, campaign) AS n_alloc
      FROM regional_spend WHERE country = 'México' AND day BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'),
k AS (SELECT *, n_alloc > 0 AND allocation_source IS NULL AS dup FROM r),
n AS (SELECT CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, campaign, strftime(day, '%Y-%m') AS month, sum(CASE WHEN NOT dup THEN spend END) AS s FROM k
      WHERE CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END IN ('google', 'bing', 'tiktok') GROUP BY 1, 2, 3),
a AS (SELECT CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, campaign, strftime(day, '%Y-%m') AS month, sum(spend) AS s FROM ad_spend
      WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' AND CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END IN ('google', 'bing', 'tiktok')
        AND campaign IN (SELECT campaign FROM regional_spend WHERE country = 'México') GROUP BY 1, 2, 3),
j AS (SELECT platform, campaign, month, coalesce(a.s, 0) AS act, coalesce(n.s, 0) AS rep FROM a FULL JOIN n USING (platform, campaign, month))
SELECT platform, campaign, round(sum(act), 0)::BIGINT AS actual_total, round(sum(rep), 0)::BIGINT AS repaired_total,
  round(sum(rep - act), 0)::BIGINT AS diff,
  string_agg(CASE WHEN abs(rep - act) >= 20 THEN substr(month, 6, 2) || ':' || CAST(round(rep - act, 0)::BIGINT AS VARCHAR) END, ' ' ORDER BY month) AS months
FROM j GROUP BY 1, 2 HAVING abs(sum(rep - act)) >= 50
