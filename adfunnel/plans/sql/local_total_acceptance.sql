-- local_total_acceptance: DuckDB statement over the tables registered as views under their own names.
WITH t AS (SELECT country, strftime(day, '%Y-%m') AS month, lower(trim(platform)) AS platform, sum(spend)::DECIMAL(38,4) AS spend,
    sum(amount_mxn)::DECIMAL(38,4) AS local_total FROM regional_spend GROUP BY 1, 2, 3),
r AS (SELECT strftime(day, '%Y-%m') AS month, round(avg(rate), 4)::DOUBLE AS rate FROM fx_daily WHERE rate <> 0 GROUP BY 1),
e AS (SELECT country, month, platform, rate, spend, local_total, spend::DOUBLE * rate AS expected FROM t LEFT JOIN r USING (month))
SELECT *, CASE WHEN expected <> 0 THEN local_total::DOUBLE / expected - 1 END AS rel_gap,
  coalesce(abs(CASE WHEN expected <> 0 THEN local_total::DOUBLE / expected - 1 END) <= 0.005, false) AS pass FROM e
