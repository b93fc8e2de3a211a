-- ingest_experiment_extract: DuckDB statement over the tables registered as views under their own names.
WITH c AS (SELECT * FROM sheet_cells WHERE sheet IN ('experiment_html', 'experiment_empty', 'experiment_csv')),
h AS (SELECT sheet, col, lower(trim(value)) AS field FROM c WHERE "row" = 1),
r AS (SELECT c.sheet, c."row", max(CASE WHEN field = 'day' THEN value END) AS day, max(CASE WHEN field = 'arm' THEN value END) AS arm, max(CASE WHEN field = 'campaign' THEN value END) AS campaign, max(CASE WHEN field = 'spend' THEN value END) AS spend, max(CASE WHEN field = 'impressions' THEN value END) AS impressions, max(CASE WHEN field = 'clicks' THEN value END) AS clicks, max(CASE WHEN field = 'leads' THEN value END) AS leads, max(CASE WHEN field = 'out_of_zone' THEN value END) AS out_of_zone, max(CASE WHEN field = 'repeats' THEN value END) AS repeats, max(CASE WHEN field = 'with_price' THEN value END) AS with_price, max(CASE WHEN field = 'qualified' THEN value END) AS qualified, max(CASE WHEN field = 'qualified_broad' THEN value END) AS qualified_broad, max(CASE WHEN field = 'qualified_broad_only' THEN value END) AS qualified_broad_only, max(CASE WHEN field = 'assigned' THEN value END) AS assigned, max(CASE WHEN field = 'appointments' THEN value END) AS appointments, max(CASE WHEN field = 'closes' THEN value END) AS closes
      FROM c JOIN h USING (sheet, col) WHERE c."row" > 1 GROUP BY 1, 2),
v AS (SELECT * FROM r WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL),
html AS (SELECT sheet, bool_or(starts_with(lower(trim(value)), '<!doctype') OR starts_with(lower(trim(value)), '<html')) AS is_html
         FROM c GROUP BY 1),
cand AS (SELECT sheet FROM (SELECT DISTINCT sheet FROM v) JOIN html USING (sheet) WHERE NOT is_html
         ORDER BY CASE sheet WHEN 'experiment_html' THEN 1 WHEN 'experiment_empty' THEN 2 ELSE 3 END LIMIT 1)
SELECT v.sheet AS candidate, CAST(day AS DATE) AS day, arm, campaign, (CASE WHEN regexp_full_match(trim(spend), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(spend) AS DOUBLE) ELSE 0.0 END) AS spend,
  (CASE WHEN regexp_full_match(trim(impressions), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(impressions) AS DOUBLE) = floor(CAST(trim(impressions) AS DOUBLE)) THEN CAST(CAST(trim(impressions) AS DOUBLE) AS BIGINT) ELSE 0 END) AS impressions, (CASE WHEN regexp_full_match(trim(clicks), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(clicks) AS DOUBLE) = floor(CAST(trim(clicks) AS DOUBLE)) THEN CAST(CAST(trim(clicks) AS DOUBLE) AS BIGINT) ELSE 0 END) AS clicks, (CASE WHEN regexp_full_match(trim(leads), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(leads) AS DOUBLE) = floor(CAST(trim(leads) AS DOUBLE)) THEN CAST(CAST(trim(leads) AS DOUBLE) AS BIGINT) ELSE 0 END) AS leads, (CASE WHEN regexp_full_match(trim(out_of_zone), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(out_of_zone) AS DOUBLE) = floor(CAST(trim(out_of_zone) AS DOUBLE)) THEN CAST(CAST(trim(out_of_zone) AS DOUBLE) AS BIGINT) ELSE 0 END) AS out_of_zone, (CASE WHEN regexp_full_match(trim(repeats), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(repeats) AS DOUBLE) = floor(CAST(trim(repeats) AS DOUBLE)) THEN CAST(CAST(trim(repeats) AS DOUBLE) AS BIGINT) ELSE 0 END) AS repeats, (CASE WHEN regexp_full_match(trim(with_price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(with_price) AS DOUBLE) = floor(CAST(trim(with_price) AS DOUBLE)) THEN CAST(CAST(trim(with_price) AS DOUBLE) AS BIGINT) ELSE 0 END) AS with_price, (CASE WHEN regexp_full_match(trim(qualified), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(qualified) AS DOUBLE) = floor(CAST(trim(qualified) AS DOUBLE)) THEN CAST(CAST(trim(qualified) AS DOUBLE) AS BIGINT) ELSE 0 END) AS qualified, (CASE WHEN regexp_full_match(trim(qualified_broad), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(qualified_broad) AS DOUBLE) = floor(CAST(trim(qualified_broad) AS DOUBLE)) THEN CAST(CAST(trim(qualified_broad) AS DOUBLE) AS BIGINT) ELSE 0 END) AS qualified_broad, (CASE WHEN regexp_full_match(trim(qualified_broad_only), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(qualified_broad_only) AS DOUBLE) = floor(CAST(trim(qualified_broad_only) AS DOUBLE)) THEN CAST(CAST(trim(qualified_broad_only) AS DOUBLE) AS BIGINT) ELSE 0 END) AS qualified_broad_only, (CASE WHEN regexp_full_match(trim(assigned), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(assigned) AS DOUBLE) = floor(CAST(trim(assigned) AS DOUBLE)) THEN CAST(CAST(trim(assigned) AS DOUBLE) AS BIGINT) ELSE 0 END) AS assigned, (CASE WHEN regexp_full_match(trim(appointments), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(appointments) AS DOUBLE) = floor(CAST(trim(appointments) AS DOUBLE)) THEN CAST(CAST(trim(appointments) AS DOUBLE) AS BIGINT) ELSE 0 END) AS appointments, (CASE WHEN regexp_full_match(trim(closes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(trim(closes) AS DOUBLE) = floor(CAST(trim(closes) AS DOUBLE)) THEN CAST(CAST(trim(closes) AS DOUBLE) AS BIGINT) ELSE 0 END) AS closes
FROM v JOIN cand USING (sheet)
