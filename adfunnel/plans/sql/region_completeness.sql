-- region_completeness: DuckDB statement over the tables registered as views under their own names.
SELECT platform, count(*)::BIGINT AS rows,
  count_if(region IS NULL OR lower(trim(region)) = 'unknown')::BIGINT AS without_region,
  count(DISTINCT region)::BIGINT AS regions, count(DISTINCT area)::BIGINT AS areas,
  string_agg(DISTINCT coalesce(allocation_source, 'NULL'), ',' ORDER BY coalesce(allocation_source, 'NULL')) AS sources
FROM regional_spend WHERE country = 'México' AND day BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' GROUP BY 1
