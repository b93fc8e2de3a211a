-- unreadable_values: DuckDB statement over the tables registered as views under their own names.
WITH heads AS (SELECT sheet, col, lower(trim(value)) AS field FROM sheet_cells
  WHERE row = 1 AND sheet IN ('quality_daily', 'quality_ads', 'experiment_csv')),
lines AS (SELECT DISTINCT sheet, row FROM sheet_cells WHERE row > 1 AND sheet IN (SELECT sheet FROM heads)),
days AS (SELECT l.sheet, l.row, max(CASE WHEN l.sheet = 'experiment_csv'
      THEN CASE WHEN regexp_full_match(c.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c.value, '%Y-%m-%d') END
      ELSE CASE WHEN regexp_full_match(trim(c.value), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(c.value), '%d/%m/%Y') END END) AS day
  FROM lines l LEFT JOIN heads h ON h.sheet = l.sheet AND h.field = 'day'
  LEFT JOIN sheet_cells c ON c.sheet = l.sheet AND c.row = l.row AND c.col = h.col GROUP BY 1, 2),
numbers AS (SELECT d.sheet, h.field, c.value FROM days d JOIN heads h ON h.sheet = d.sheet
    AND h.field NOT IN ('day', 'channel', 'source', 'campaign', 'ad', 'arm')
  LEFT JOIN sheet_cells c ON c.sheet = d.sheet AND c.row = d.row AND c.col = h.col WHERE d.day IS NOT NULL),
payloads AS (SELECT payload AS p, json_valid(payload) AND ltrim(payload) LIKE '{%' AS ok FROM ad_insights),
texts AS (SELECT ok,
    CASE WHEN ok THEN coalesce(json_extract_string(p, '$."metadata.readable_time"'), json_extract_string(p, '$.metadata.readable_time'),
      json_extract_string(p, '$.readable_time'), json_extract_string(p, '$.metadata_readable_time'), json_extract_string(p, '$.date'),
      json_extract_string(p, '$.day')) END AS day,
    CASE WHEN ok THEN coalesce(json_extract_string(p, '$."campaign.spend"'), json_extract_string(p, '$.campaign.spend'),
      json_extract_string(p, '$.spend'), json_extract_string(p, '$.campaign_spend')) END AS spend FROM payloads),
found AS (
  SELECT sheet AS feed, 'day' AS field, 'invalid' AS reason FROM days WHERE day IS NULL
  UNION ALL SELECT sheet, field, CASE WHEN coalesce(trim(value), '') = '' THEN 'empty'
      WHEN NOT regexp_full_match(trim(value), CASE WHEN sheet = 'experiment_csv' THEN '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'
        ELSE '[+-]?[0-9.,]*[0-9][0-9.,]*' END) THEN 'invalid' END FROM numbers
  UNION ALL SELECT 'crm_deals', 'lead_id', CASE WHEN coalesce(trim(lead_id), '') = '' THEN 'empty'
      WHEN NOT regexp_full_match(trim(lead_id), '[0-9]+') THEN 'invalid' END FROM crm_deals
  UNION ALL SELECT 'ad_insights', CASE WHEN NOT ok THEN 'payload' WHEN NOT valid_day THEN 'day' ELSE 'spend' END,
      CASE WHEN NOT ok OR NOT valid_day THEN 'invalid' WHEN coalesce(trim(spend), '') = '' THEN 'empty'
        WHEN TRY_CAST(trim(spend) AS DECIMAL(18,4)) IS NULL THEN 'invalid' END
    FROM (SELECT *, coalesce(regexp_matches(trim(day), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') OR regexp_full_match(trim(day), '[0-9]{10}([0-9]{3})?')
      OR try_strptime(trim(day), '%b %d, %Y') IS NOT NULL, false) AS valid_day FROM texts))
SELECT feed, field, reason, count(*) AS occurrences FROM found WHERE reason IS NOT NULL GROUP BY ALL
