-- monthly_fx: DuckDB statement over the tables registered as views under their own names.
SELECT strftime(day, '%Y-%m') AS month, round(avg(rate), 4)::DOUBLE AS rate, count(*)::BIGINT AS days
FROM fx_daily WHERE rate IS NOT NULL AND rate <> 0 GROUP BY 1
