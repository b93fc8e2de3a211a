-- spend_to_cutoffs: DuckDB statement over the tables registered as views under their own names.
SELECT CASE WHEN lower(trim(platform)) IS NULL OR lower(trim(platform)) = '' THEN '(none)' ELSE lower(trim(platform)) END AS platform,
  round(sum(CASE WHEN day <= DATE '2026-04-22' THEN spend ELSE 0 END), 0)::BIGINT AS to_first,
  round(sum(CASE WHEN day <= DATE '2026-04-30' THEN spend ELSE 0 END), 0)::BIGINT AS to_second
FROM ad_spend WHERE strftime(day, '%Y-%m') = '2026-04' GROUP BY 1
