-- channel_benchmark: DuckDB statement over the tables registered as views under their own names.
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
s AS (SELECT CASE WHEN contains(lower(campaign), 'brand') THEN 'Brand' WHEN starts_with(lower(campaign), 'fb_') OR contains(lower(campaign), '-mta-') THEN 'Meta'
         WHEN contains(lower(campaign), 'tiktok') OR contains(lower(campaign), '-tka-') THEN 'TikTok'
         WHEN contains(lower(campaign), 'gdg') THEN 'Demand Gen'
         WHEN lower(campaign) LIKE '%performance_max%' OR contains(lower(campaign), 'gpm') THEN 'P Max'
         WHEN contains(lower(campaign), 'gsr') OR contains(lower(campaign), 'sem') OR starts_with(lower(campaign), 'bing_') OR contains(lower(campaign), '-gga-') THEN 'Search'
         ELSE 'Other' END AS channel, sum(spend) AS spend FROM ad_spend
      WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
        AND NOT (contains(lower(campaign), 'leadads') OR contains(lower(campaign), 'leadform')
                 OR contains(lower(campaign), '-lfr-') OR contains(lower(campaign), 'messenger'))
      GROUP BY 1),
l AS (SELECT CASE WHEN contains(lower(campaign_tag), 'brand') THEN 'Brand' WHEN starts_with(lower(campaign_tag), 'fb_') OR contains(lower(campaign_tag), '-mta-') THEN 'Meta'
         WHEN contains(lower(campaign_tag), 'tiktok') OR contains(lower(campaign_tag), '-tka-') THEN 'TikTok'
         WHEN contains(lower(campaign_tag), 'gdg') THEN 'Demand Gen'
         WHEN lower(campaign_tag) LIKE '%performance_max%' OR contains(lower(campaign_tag), 'gpm') THEN 'P Max'
         WHEN contains(lower(campaign_tag), 'gsr') OR contains(lower(campaign_tag), 'sem') OR starts_with(lower(campaign_tag), 'bing_') OR contains(lower(campaign_tag), '-gga-') THEN 'Search'
         ELSE 'Other' END AS channel, count(*)::BIGINT AS leads, count(priced_at)::BIGINT AS qualified,
        count_if(lead_id IN (SELECT lead_id FROM assignments))::BIGINT AS assigned
      FROM d WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' AND source_id = 3 GROUP BY 1)
SELECT channel, CAST(spend AS DECIMAL(38,4)) AS spend, leads, qualified, assigned,
  round(spend / nullif(leads, 0), 2)::DOUBLE AS cpl, round(spend / nullif(qualified, 0), 2)::DOUBLE AS cpql,
  round(spend / nullif(assigned, 0), 2)::DOUBLE AS cpla
FROM s JOIN l USING (channel) WHERE channel NOT IN ('Brand', 'Other')
