-- coverage_profile: DuckDB statement over the tables registered as views under their own names.
WITH u AS (
  SELECT 'regional' AS origin, country, platform, day, CAST(spend AS DECIMAL(38,9)) AS spend FROM regional_spend WHERE day >= DATE '2026-01-01'
  UNION ALL SELECT 'trusted', NULL, platform, day, CAST(spend AS DECIMAL(38,9)) FROM ad_spend WHERE day >= DATE '2026-01-01'
  UNION ALL SELECT 'manual', NULL, platform, day, CAST(spend_local AS DECIMAL(38,9)) FROM manual_spend WHERE day >= DATE '2026-01-01')
SELECT origin, country, platform, count(*)::BIGINT AS rows, min(day) AS first_day, max(day) AS last_day,
  CAST(sum(spend) AS DECIMAL(38,9)) AS spend FROM u GROUP BY 1, 2, 3
