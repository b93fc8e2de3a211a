-- missing_fx_audit: DuckDB statement over the tables registered as views under their own names.
SELECT strftime(day, '%Y-%m') AS month, count(*)::BIGINT AS rows, count_if(amount_mxn IS NULL)::BIGINT AS mxn_null,
  count_if(amount_cop IS NULL)::BIGINT AS cop_null,
  CAST(sum(CASE WHEN amount_mxn IS NULL THEN coalesce(spend, 0) ELSE 0 END) AS DECIMAL(38,4)) AS usd_without_mxn,
  min(CASE WHEN amount_mxn IS NULL THEN day END) AS first_day, max(CASE WHEN amount_mxn IS NULL THEN day END) AS last_day
FROM regional_spend WHERE country = 'México' GROUP BY 1
