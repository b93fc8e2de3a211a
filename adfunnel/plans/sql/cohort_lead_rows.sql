-- cohort_lead_rows: DuckDB statement over the tables registered as views under their own names.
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
dc AS (
  SELECT nullif(campaign_tag, '') AS campaign_tag, nullif(campaign, '') AS campaign, nullif(channel, '') AS channel,
         nullif(medium, '') AS medium, nullif(platform, '') AS platform, nullif(media, '') AS media
  FROM campaign_dict),
dk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_tag ORDER BY channel ASC NULLS FIRST, medium ASC NULLS FIRST,
      platform ASC NULLS FIRST, media ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
    FROM dc WHERE campaign_tag IS NOT NULL AND (campaign_tag IS NOT NULL OR campaign IS NOT NULL)) WHERE rn = 1),
l AS (
  SELECT d.*, dk.channel AS d_channel, dk.medium AS d_medium, dk.platform AS d_platform, dk.campaign AS d_campaign,
         (d.campaign_tag IS NULL OR d.campaign_tag IN ('', 'xxxxx')) AS untagged
  FROM d LEFT JOIN dk ON dk.campaign_tag = d.campaign_tag
  WHERE CAST(d.created_at AS DATE) >= DATE '2025-01-01' AND CAST(d.created_at AS DATE) < DATE '2026-05-01'
    AND d.source_id IN (3, 7, 47))
SELECT CAST(created_at AS DATE) AS day,
  CAST(CASE WHEN untagged THEN source_id WHEN d_channel = 'WEB' THEN 3 WHEN d_channel = 'VALUATION' THEN 7
       WHEN d_channel = 'LEAD FORMS' THEN 47 WHEN d_channel IN ('BRAND', 'LISTINGS') THEN 0 ELSE source_id END AS INT) AS source_id,
  d_platform AS platform, d_campaign AS campaign,
  CASE WHEN untagged THEN (CASE source_id WHEN 47 THEN 'Lead Forms Paid' WHEN 3 THEN 'Web Direct' WHEN 7 THEN 'Valuation Direct' END)
       WHEN d_medium IS NULL OR d_medium = '' THEN campaign_tag ELSE d_medium END AS sub_source,
  count(*)::BIGINT AS created, count(first_qualified_at)::BIGINT AS qualified, count(first_assigned_at)::BIGINT AS assigned,
  count(appointment_at)::BIGINT AS appointments, count(closed_at)::BIGINT AS closes
FROM l GROUP BY ALL
