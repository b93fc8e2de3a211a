-- worst_duplicates: DuckDB statement over the tables registered as views under their own names.
WITH g AS (
  SELECT day, platform, campaign, bool_or(allocation_source IS NOT NULL) AS has_alloc,
    sum(CASE WHEN allocation_source IS NOT NULL THEN spend ELSE 0 END) AS allocated_spend,
    sum(CASE WHEN allocation_source IS NULL THEN spend ELSE 0 END) AS duplicate_spend,
    count_if(allocation_source IS NOT NULL)::BIGINT AS allocated_rows, max(clicks)::BIGINT AS max_clicks
  FROM regional_spend WHERE country = 'México' GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY duplicate_spend DESC, day, platform, campaign) AS INT) AS rank, day, platform, campaign,
  CAST(allocated_spend AS DECIMAL(38,4)) allocated_spend, CAST(duplicate_spend AS DECIMAL(38,4)) duplicate_spend, allocated_rows, max_clicks
FROM g WHERE has_alloc AND duplicate_spend > 0 ORDER BY rank LIMIT 5
