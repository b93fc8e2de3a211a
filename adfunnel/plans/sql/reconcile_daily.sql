-- reconcile_daily: DuckDB statement over the tables registered as views under their own names.
WITH c AS (
  SELECT day, sum(spend) AS cs, count(*)::BIGINT AS rows,
    string_agg(DISTINCT coalesce(allocation_source, 'NULL'), ',' ORDER BY coalesce(allocation_source, 'NULL')) AS sources,
    count_if(allocation_source IS NULL)::BIGINT AS null_source_rows,
    sum(CASE WHEN allocation_source IS NULL THEN spend ELSE 0 END) AS ns,
    sum(CASE WHEN area = 'Other areas' THEN spend ELSE 0 END) AS ca
  FROM regional_spend WHERE campaign = 'FB_Web_Conv_MX_AlwaysOn' AND day BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' GROUP BY 1),
t AS (SELECT day, sum(spend) AS ts FROM ad_spend WHERE campaign = 'FB_Web_Conv_MX_AlwaysOn'
      AND day BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' GROUP BY 1)
SELECT day, CAST(ts AS DECIMAL(38,4)) trusted_spend, CAST(cs AS DECIMAL(38,4)) candidate_spend,
  round(cs / nullif(ts, 0), 3)::DOUBLE AS ratio, rows, sources, null_source_rows,
  CAST(ns AS DECIMAL(38,4)) null_source_spend, CAST(ca AS DECIMAL(38,4)) catch_all_spend, CAST(cs - ca AS DECIMAL(38,4)) without_catch_all
FROM t FULL JOIN c USING (day)
