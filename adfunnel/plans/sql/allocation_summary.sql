-- allocation_summary: DuckDB statement over the tables registered as views under their own names.
WITH r AS (
  SELECT *, count_if(allocation_source IS NOT NULL) OVER (PARTITION BY day, platform, campaign) AS n_alloc
  FROM regional_spend WHERE country = 'México' AND day BETWEEN DATE '2026-04-01' AND DATE '2026-04-30')
SELECT platform, CAST(sum(spend) AS DECIMAL(38,4)) AS raw,
  CAST(sum(CASE WHEN NOT (n_alloc > 0 AND allocation_source IS NULL) THEN spend END) AS DECIMAL(38,4)) AS repaired,
  CAST(sum(CASE WHEN allocation_source IS NULL THEN spend END) AS DECIMAL(38,4)) AS unallocated,
  count_if(allocation_source IS NULL)::BIGINT AS unallocated_rows, CAST(sum(amount_mxn) AS DECIMAL(38,4)) AS mxn
FROM r GROUP BY 1
