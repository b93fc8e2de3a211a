-- ingest_quality_extract: DuckDB statement over the tables registered as views under their own names.
WITH c AS (SELECT * FROM sheet_cells WHERE sheet IN ('quality_daily', 'quality_ads')),
h AS (SELECT sheet, col, lower(trim(value)) AS field FROM c WHERE "row" = 1),
r AS (SELECT c.sheet, c."row",
  max(CASE WHEN field = 'day' THEN value END) AS day, max(CASE WHEN field = 'channel' THEN value END) AS channel,
  max(CASE WHEN field = 'source' THEN value END) AS source, max(CASE WHEN field = 'campaign' THEN value END) AS campaign,
  max(CASE WHEN field = 'ad' THEN value END) AS ad, max(CASE WHEN field = 'leads' THEN value END) AS leads,
  max(CASE WHEN field = 'with_price' THEN value END) AS with_price, max(CASE WHEN field = 'without_price' THEN value END) AS without_price,
  max(CASE WHEN field = 'pct_without_price' THEN value END) AS pct
  FROM c JOIN h USING (sheet, col) WHERE c."row" > 1 GROUP BY 1, 2)
SELECT sheet, CAST("row" AS INT) AS "row", CAST(try_strptime(trim(day), '%d/%m/%Y') AS DATE) AS day, channel, source, campaign, ad,
  coalesce(CAST(trunc((CASE WHEN regexp_full_match((CASE WHEN regexp_matches(trim(leads), '[.,]') THEN regexp_replace(regexp_extract(trim(leads), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(leads), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(leads) END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST((CASE WHEN regexp_matches(trim(leads), '[.,]') THEN regexp_replace(regexp_extract(trim(leads), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(leads), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(leads) END) AS DOUBLE) END)) AS BIGINT), 0) AS leads, coalesce(CAST(trunc((CASE WHEN regexp_full_match((CASE WHEN regexp_matches(trim(with_price), '[.,]') THEN regexp_replace(regexp_extract(trim(with_price), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(with_price), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(with_price) END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST((CASE WHEN regexp_matches(trim(with_price), '[.,]') THEN regexp_replace(regexp_extract(trim(with_price), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(with_price), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(with_price) END) AS DOUBLE) END)) AS BIGINT), 0) AS with_price,
  coalesce(CAST(trunc((CASE WHEN regexp_full_match((CASE WHEN regexp_matches(trim(without_price), '[.,]') THEN regexp_replace(regexp_extract(trim(without_price), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(without_price), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(without_price) END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST((CASE WHEN regexp_matches(trim(without_price), '[.,]') THEN regexp_replace(regexp_extract(trim(without_price), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(without_price), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(without_price) END) AS DOUBLE) END)) AS BIGINT), 0) AS without_price, coalesce((CASE WHEN regexp_full_match((CASE WHEN regexp_matches(trim(pct), '[.,]') THEN regexp_replace(regexp_extract(trim(pct), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(pct), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(pct) END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST((CASE WHEN regexp_matches(trim(pct), '[.,]') THEN regexp_replace(regexp_extract(trim(pct), '^(.*)[.,]([^.,]*)$', 1), '[.,]', '', 'g') || '.' || regexp_extract(trim(pct), '^(.*)[.,]([^.,]*)$', 2) ELSE trim(pct) END) AS DOUBLE) END), 0.0) AS pct_without_price
FROM r WHERE regexp_full_match(trim(day), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(trim(day), '%d/%m/%Y') IS NOT NULL
