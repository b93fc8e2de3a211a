-- reconcile_repaired: DuckDB statement over the tables registered as views under their own names.
WITH r AS (SELECT *, count_if(allocation_source IS NOT NULL) OVER (PARTITION BY day, platform, campaign) AS n_alloc
      FROM regional_spend WHERE country = 'México' AND day >= DATE '2026-01-01' AND day < DATE '2026-05-01'),
k AS (SELECT *, n_alloc > 0 AND allocation_source IS NULL AS dup FROM r),
cd AS (SELECT day, platform, campaign, sum(CASE WHEN NOT dup THEN spend END) AS s, sum(CASE WHEN NOT dup THEN amount_mxn END) AS m,
         CASE WHEN platform = 'Facebook' THEN sum(CASE WHEN NOT dup THEN clicks END) ELSE max(clicks) END AS c FROM k GROUP BY 1, 2, 3),
c AS (SELECT strftime(day, '%Y-%m') AS month, CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, sum(s) AS rs, sum(m) AS rm, sum(c)::BIGINT AS rc FROM cd GROUP BY 1, 2),
t AS (SELECT strftime(day, '%Y-%m') AS month, CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, sum(spend) AS ts, sum(clicks)::BIGINT AS tc FROM ad_spend
      WHERE day >= DATE '2026-01-01' AND day < DATE '2026-05-01' AND campaign IN (SELECT campaign FROM regional_spend WHERE country = 'México')
      GROUP BY 1, 2)
SELECT month, platform, CAST(ts AS DECIMAL(38,4)) AS trusted_spend, CAST(rs AS DECIMAL(38,4)) AS repaired_spend,
  round(rs / nullif(ts, 0) - 1, 4)::DOUBLE AS rel_diff, CAST(rm AS DECIMAL(38,4)) AS repaired_mxn, tc AS trusted_clicks, rc AS repaired_clicks
FROM t FULL JOIN c USING (month, platform)
