-- campaign_month_pivot: DuckDB statement over the tables registered as views under their own names.
SELECT campaign,
  round(sum(CASE WHEN strftime(day, '%Y-%m') = '2026-01' THEN spend ELSE 0 END), 0)::BIGINT AS m01,
  round(sum(CASE WHEN strftime(day, '%Y-%m') = '2026-02' THEN spend ELSE 0 END), 0)::BIGINT AS m02,
  round(sum(CASE WHEN strftime(day, '%Y-%m') = '2026-03' THEN spend ELSE 0 END), 0)::BIGINT AS m03,
  round(sum(CASE WHEN strftime(day, '%Y-%m') = '2026-04' THEN spend ELSE 0 END), 0)::BIGINT AS m04,
  min(day) AS first_day, max(day) AS last_day
FROM ad_spend WHERE lower(trim(platform)) = 'google' AND strftime(day, '%Y-%m') IN ('2026-01', '2026-02', '2026-03', '2026-04')
GROUP BY 1
