-- quality_by_channel: DuckDB statement over the tables registered as views under their own names.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY
      ((first_qualified_at IS NOT NULL)::INT + (priced_at IS NOT NULL)::INT + (first_assigned_at IS NOT NULL)::INT
       + (appointment_at IS NOT NULL)::INT + (closed_at IS NOT NULL)::INT) DESC,
      closed_at DESC NULLS LAST, appointment_at DESC NULLS LAST, first_assigned_at DESC NULLS LAST,
      priced_at DESC NULLS LAST, first_qualified_at DESC NULLS LAST, created_at DESC NULLS LAST,
      campaign_tag DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, utm_source DESC NULLS LAST,
      source_id DESC NULLS LAST, in_zone DESC NULLS LAST) AS rn
    FROM leads) WHERE rn = 1),
flags AS (
  SELECT TRY_CAST(trim(lead_id) AS BIGINT) AS lid,
         bool_or(ask_price IS NOT NULL) AS priced,
         first(ad ORDER BY (ask_price IS NULL), deal_id) AS ad_raw
  FROM crm_deals WHERE regexp_full_match(trim(lead_id), '[0-9]+') AND TRY_CAST(trim(lead_id) AS BIGINT) IS NOT NULL
  GROUP BY 1),
fl AS (SELECT lid, priced, CASE WHEN trim(ad_raw) IS NULL OR trim(ad_raw) = '' THEN '(no ad)' ELSE trim(ad_raw) END AS ad
       FROM flags),
b AS (
  SELECT d.*, CAST(created_at AS DATE) AS day, CASE WHEN starts_with(lower(campaign_tag), 'fb_') OR contains(lower(campaign_tag), '-mta-') THEN 'Meta'
         WHEN contains(lower(campaign_tag), 'tiktok') OR contains(lower(campaign_tag), '-tka-') THEN 'TikTok'
         WHEN contains(lower(campaign_tag), 'gdg') THEN 'Demand Gen'
         WHEN lower(campaign_tag) LIKE '%performance_max%' OR contains(lower(campaign_tag), 'gpm') THEN 'P Max'
         WHEN contains(lower(campaign_tag), 'gsr') OR contains(lower(campaign_tag), 'sem') OR starts_with(lower(campaign_tag), 'bing_') OR contains(lower(campaign_tag), '-gga-') THEN 'Search'
         ELSE 'Other' END AS channel, coalesce(fl.priced, false) AS priced
  FROM d LEFT JOIN fl ON fl.lid = d.lead_id
  WHERE source_id = 3 AND CAST(created_at AS DATE) >= DATE '2026-05-01' - 90 AND CAST(created_at AS DATE) < DATE '2026-05-01'
    AND campaign_tag IS NOT NULL AND NOT (contains(lower(campaign_tag), 'pricecheck') OR contains(lower(campaign_tag), '-org-')
    OR contains(lower(campaign_tag), 'organic') OR contains(lower(campaign_tag), 'reactivate')))
SELECT day, channel, count(*)::BIGINT AS leads, count_if(priced)::BIGINT AS with_price,
  (count(*) - count_if(priced))::BIGINT AS without_price, round(100.0 * (count(*) - count_if(priced)) / count(*), 2) AS pct_without_price,
  count_if(first_assigned_at IS NOT NULL AND priced)::BIGINT AS assigned_with_price,
  count_if(first_assigned_at IS NOT NULL AND NOT priced)::BIGINT AS assigned_without_price,
  count(first_qualified_at)::BIGINT AS qualified, round(100.0 * count(first_qualified_at) / count(*), 2) AS pct_qualified
FROM b WHERE channel <> 'Other' GROUP BY 1, 2
