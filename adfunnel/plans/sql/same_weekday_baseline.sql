-- same_weekday_baseline: DuckDB statement over the tables registered as views under their own names.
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
c AS (SELECT CAST(created_at AS DATE) AS day, CASE WHEN starts_with(lower(campaign_tag), 'fb_') OR contains(lower(campaign_tag), '-mta-') THEN 'Meta'
         WHEN contains(lower(campaign_tag), 'tiktok') OR contains(lower(campaign_tag), '-tka-') THEN 'TikTok'
         WHEN contains(lower(campaign_tag), 'gdg') THEN 'Demand Gen'
         WHEN lower(campaign_tag) LIKE '%performance_max%' OR contains(lower(campaign_tag), 'gpm') THEN 'P Max'
         WHEN contains(lower(campaign_tag), 'gsr') OR contains(lower(campaign_tag), 'sem') OR starts_with(lower(campaign_tag), 'bing_') OR contains(lower(campaign_tag), '-gga-') THEN 'Search'
         ELSE 'Other' END AS channel, count(*) AS n FROM d
      WHERE campaign_tag IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '2026-04-01' - 7 AND DATE '2026-04-30' GROUP BY 1, 2),
g AS (SELECT CAST(range AS DATE) AS day, ch.channel FROM range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY),
      (SELECT DISTINCT channel FROM c) ch)
SELECT g.day, g.channel, coalesce(a.n, 0)::BIGINT AS leads, coalesce(b.n, 0)::BIGINT AS week_before,
  (coalesce(a.n, 0) - coalesce(b.n, 0))::BIGINT AS change, coalesce(a.n, 0) / nullif(coalesce(b.n, 0), 0) AS ratio
FROM g LEFT JOIN c a ON a.day = g.day AND a.channel = g.channel LEFT JOIN c b ON b.day = g.day - 7 AND b.channel = g.channel
