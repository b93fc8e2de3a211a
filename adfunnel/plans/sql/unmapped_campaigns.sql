-- unmapped_campaigns: DuckDB statement over the tables registered as views under their own names.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY
      ((first_qualified_at IS NOT NULL)::INT + (priced_at IS NOT NULL)::INT + (first_assigned_at IS NOT NULL)::INT
       + (appointment_at IS NOT NULL)::INT + (closed_at IS NOT NULL)::INT) DESC,
      closed_at DESC NULLS LAST, appointment_at DESC NULLS LAST, first_assigned_at DESC NULLS LAST,
      priced_at DESC NULLS LAST, first_qualified_at DESC NULLS LAST, created_at DESC NULLS LAST,
      campaign_tag DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, utm_source DESC NULLS LAST,
      source_id DESC NULLS LAST, in_zone DESC NULLS LAST) AS rn
    FROM leads) WHERE rn = 1)
, k AS (SELECT DISTINCT 'spend' AS side, campaign AS key FROM campaign_dict WHERE campaign <> ''
      UNION ALL SELECT DISTINCT 'leads', campaign_tag FROM campaign_dict WHERE campaign_tag <> ''),
n AS (SELECT 'spend' AS side, campaign AS name, min(day) AS first_day, max(day) AS last_day, sum(spend)::DECIMAL(38,4) AS spend,
        NULL::BIGINT AS leads FROM ad_spend GROUP BY campaign
      UNION ALL SELECT 'leads', campaign_tag, min(created_at)::DATE, max(created_at)::DATE, NULL, count(*) FROM d GROUP BY campaign_tag)
SELECT side, name, first_day, last_day, spend, leads,
  (SELECT key FROM k WHERE k.side = n.side AND levenshtein(lower(trim(key)), lower(trim(name))) <= 1
   ORDER BY levenshtein(lower(trim(key)), lower(trim(name))), key LIMIT 1) AS near_key
FROM n WHERE name NOT IN ('', 'xxxxx') AND NOT EXISTS (SELECT 1 FROM k WHERE k.side = n.side AND key = name)
