-- reconcile_monthly: DuckDB statement over the tables registered as views under their own names.
WITH c AS (
  SELECT strftime(day, '%Y-%m') AS month, CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, sum(spend) cs, sum(clicks)::BIGINT cc, sum(impressions)::BIGINT ci,
    sum(amount_mxn) cm, sum(original_amount) co, string_agg(DISTINCT currency, ',' ORDER BY currency) cur
  FROM regional_spend WHERE country = 'México' AND day >= DATE '2026-01-01' AND day < DATE '2026-05-01' GROUP BY 1, 2),
t AS (SELECT strftime(day, '%Y-%m') AS month, CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform, sum(spend) ts, sum(clicks)::BIGINT tc, sum(impressions)::BIGINT ti
      FROM ad_spend WHERE day >= DATE '2026-01-01' AND day < DATE '2026-05-01'
        AND campaign IN (SELECT campaign FROM regional_spend WHERE country = 'México') GROUP BY 1, 2)
SELECT month, platform, CAST(ts AS DECIMAL(38,4)) trusted_spend, CAST(cs AS DECIMAL(38,4)) candidate_spend,
  round(cs / nullif(ts, 0) - 1, 4)::DOUBLE AS rel_diff, CAST(cm AS DECIMAL(38,4)) candidate_mxn,
  round(cm / nullif(cs, 0), 2)::DOUBLE AS implied_rate, CAST(co AS DECIMAL(38,4)) original_total, cur AS currencies,
  tc trusted_clicks, cc candidate_clicks, ti trusted_impressions, ci candidate_impressions
FROM t FULL JOIN c USING (month, platform)
