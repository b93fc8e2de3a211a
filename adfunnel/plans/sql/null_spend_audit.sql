-- null_spend_audit: DuckDB statement over the tables registered as views under their own names.
SELECT platform, strftime(day, '%Y-%m') AS month, count(*)::BIGINT AS rows, min(day) AS first_day,
  sum(clicks)::BIGINT AS clicks, count_if(original_amount IS NULL)::BIGINT AS null_original,
  string_agg(DISTINCT coalesce(allocation_source, 'NULL'), ',' ORDER BY coalesce(allocation_source, 'NULL')) AS sources
FROM regional_spend WHERE country = 'Colombia' AND spend IS NULL GROUP BY 1, 2
