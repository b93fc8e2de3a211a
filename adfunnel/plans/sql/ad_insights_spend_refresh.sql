-- ad_insights_spend_refresh: DuckDB statement over the tables registered as views under their own names.
WITH v AS (SELECT * FROM ad_insights WHERE json_valid(payload) AND ltrim(payload) LIKE '{%'),
p AS (SELECT coalesce(json_extract_string(payload, '$."campaign.id"'), json_extract_string(payload, '$.campaign.id'), json_extract_string(payload, '$.id'), json_extract_string(payload, '$.campaign_id')) AS campaign_id,
  coalesce((CASE WHEN regexp_matches(trim(coalesce(json_extract_string(payload, '$."metadata.readable_time"'), json_extract_string(payload, '$.metadata.readable_time'), json_extract_string(payload, '$.readable_time'), json_extract_string(payload, '$.metadata_readable_time'))), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(coalesce(json_extract_string(payload, '$."metadata.readable_time"'), json_extract_string(payload, '$.metadata.readable_time'), json_extract_string(payload, '$.readable_time'), json_extract_string(payload, '$.metadata_readable_time'))), 1, 10) AS DATE)
      WHEN regexp_full_match(trim(coalesce(json_extract_string(payload, '$."metadata.readable_time"'), json_extract_string(payload, '$.metadata.readable_time'), json_extract_string(payload, '$.readable_time'), json_extract_string(payload, '$.metadata_readable_time'))), '[0-9]{10}') THEN DATE '1970-01-01' + CAST(floor((CAST(trim(coalesce(json_extract_string(payload, '$."metadata.readable_time"'), json_extract_string(payload, '$.metadata.readable_time'), json_extract_string(payload, '$.readable_time'), json_extract_string(payload, '$.metadata_readable_time'))) AS BIGINT) - 21600) / 86400) AS INTEGER)
      WHEN regexp_full_match(trim(coalesce(json_extract_string(payload, '$."metadata.readable_time"'), json_extract_string(payload, '$.metadata.readable_time'), json_extract_string(payload, '$.readable_time'), json_extract_string(payload, '$.metadata_readable_time'))), '[0-9]{13}') THEN DATE '1970-01-01' + CAST(floor((floor(CAST(trim(coalesce(json_extract_string(payload, '$."metadata.readable_time"'), json_extract_string(payload, '$.metadata.readable_time'), json_extract_string(payload, '$.readable_time'), json_extract_string(payload, '$.metadata_readable_time'))) AS BIGINT) / 1000) - 21600) / 86400) AS INTEGER)
      ELSE CAST(try_strptime(trim(coalesce(json_extract_string(payload, '$."metadata.readable_time"'), json_extract_string(payload, '$.metadata.readable_time'), json_extract_string(payload, '$.readable_time'), json_extract_string(payload, '$.metadata_readable_time'))), '%b %d, %Y') AS DATE) END), (CASE WHEN regexp_matches(trim(json_extract_string(payload, '$.readable_time')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(json_extract_string(payload, '$.readable_time')), 1, 10) AS DATE)
      WHEN regexp_full_match(trim(json_extract_string(payload, '$.readable_time')), '[0-9]{10}') THEN DATE '1970-01-01' + CAST(floor((CAST(trim(json_extract_string(payload, '$.readable_time')) AS BIGINT) - 21600) / 86400) AS INTEGER)
      WHEN regexp_full_match(trim(json_extract_string(payload, '$.readable_time')), '[0-9]{13}') THEN DATE '1970-01-01' + CAST(floor((floor(CAST(trim(json_extract_string(payload, '$.readable_time')) AS BIGINT) / 1000) - 21600) / 86400) AS INTEGER)
      ELSE CAST(try_strptime(trim(json_extract_string(payload, '$.readable_time')), '%b %d, %Y') AS DATE) END),
           (CASE WHEN regexp_matches(trim(json_extract_string(payload, '$.date')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(json_extract_string(payload, '$.date')), 1, 10) AS DATE)
      WHEN regexp_full_match(trim(json_extract_string(payload, '$.date')), '[0-9]{10}') THEN DATE '1970-01-01' + CAST(floor((CAST(trim(json_extract_string(payload, '$.date')) AS BIGINT) - 21600) / 86400) AS INTEGER)
      WHEN regexp_full_match(trim(json_extract_string(payload, '$.date')), '[0-9]{13}') THEN DATE '1970-01-01' + CAST(floor((floor(CAST(trim(json_extract_string(payload, '$.date')) AS BIGINT) / 1000) - 21600) / 86400) AS INTEGER)
      ELSE CAST(try_strptime(trim(json_extract_string(payload, '$.date')), '%b %d, %Y') AS DATE) END), (CASE WHEN regexp_matches(trim(json_extract_string(payload, '$.day')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(json_extract_string(payload, '$.day')), 1, 10) AS DATE)
      WHEN regexp_full_match(trim(json_extract_string(payload, '$.day')), '[0-9]{10}') THEN DATE '1970-01-01' + CAST(floor((CAST(trim(json_extract_string(payload, '$.day')) AS BIGINT) - 21600) / 86400) AS INTEGER)
      WHEN regexp_full_match(trim(json_extract_string(payload, '$.day')), '[0-9]{13}') THEN DATE '1970-01-01' + CAST(floor((floor(CAST(trim(json_extract_string(payload, '$.day')) AS BIGINT) / 1000) - 21600) / 86400) AS INTEGER)
      ELSE CAST(try_strptime(trim(json_extract_string(payload, '$.day')), '%b %d, %Y') AS DATE) END)) AS day,
  coalesce(json_extract_string(payload, '$."campaign.name"'), json_extract_string(payload, '$.campaign.name'), json_extract_string(payload, '$.name'), json_extract_string(payload, '$.campaign_name')) AS campaign_name, TRY_CAST(trim(coalesce(json_extract_string(payload, '$."campaign.spend"'), json_extract_string(payload, '$.campaign.spend'), json_extract_string(payload, '$.spend'), json_extract_string(payload, '$.campaign_spend'))) AS DECIMAL(18,4)) AS spend_local,
  CAST(trunc(TRY_CAST(trim(coalesce(json_extract_string(payload, '$."campaign.clicks"'), json_extract_string(payload, '$.campaign.clicks'), json_extract_string(payload, '$.clicks'), json_extract_string(payload, '$.campaign_clicks'))) AS DECIMAL(38,4))) AS BIGINT) AS clicks,
  CAST(trunc(TRY_CAST(trim(coalesce(json_extract_string(payload, '$."campaign.impressions"'), json_extract_string(payload, '$.campaign.impressions'), json_extract_string(payload, '$.impressions'), json_extract_string(payload, '$.campaign_impressions'))) AS DECIMAL(38,4))) AS BIGINT) AS impressions, read_at FROM v)
SELECT campaign_id, day, campaign_name, spend_local, clicks, impressions, read_at FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, day ORDER BY read_at DESC, campaign_name DESC NULLS LAST,
    spend_local DESC NULLS LAST, clicks DESC NULLS LAST, impressions DESC NULLS LAST) AS rn FROM p WHERE day IS NOT NULL)
WHERE rn = 1
