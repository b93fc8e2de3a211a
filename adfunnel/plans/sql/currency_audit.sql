-- currency_audit: DuckDB statement over the tables registered as views under their own names.
WITH r AS (SELECT * FROM regional_spend WHERE country = 'México' AND day BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
  AND amount_usd > 0.05)
SELECT strftime(day, '%Y-%m') AS month, platform, string_agg(DISTINCT currency, ',' ORDER BY currency) AS currencies,
  count_if(abs(spend - amount_usd) > 0.01)::BIGINT AS spend_ne_usd, count_if(abs(original_amount - spend) > 0.01)::BIGINT AS orig_ne_spend,
  round(min(amount_mxn / nullif(amount_usd, 0)), 2)::DOUBLE AS rate_min, round(max(amount_mxn / nullif(amount_usd, 0)), 2)::DOUBLE AS rate_max,
  round(sum(amount_mxn) / nullif(sum(CASE WHEN amount_mxn IS NOT NULL THEN amount_usd END), 0), 2)::DOUBLE AS rate_weighted,
  round(sum(original_amount) / nullif(sum(amount_mxn), 0), 3)::DOUBLE AS orig_over_mxn
FROM r GROUP BY 1, 2
