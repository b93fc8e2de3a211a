-- channel_event_series: DuckDB statement over the tables registered as views under their own names.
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
spine AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-01-15', DATE '2026-05-02', INTERVAL 1 DAY)),
l AS (SELECT * FROM d WHERE contains(lower(campaign_tag), 'newchannel')
      AND (utm_source IS NULL OR utm_source <> 'organic_referral') AND (email IS NULL OR NOT contains(lower(email), 'qa.example'))),
ev AS (
  SELECT CAST(created_at AS DATE) AS day, 'c' AS s FROM l
  UNION ALL SELECT CAST(priced_at AS DATE), 'q' FROM l WHERE priced_at IS NOT NULL
  UNION ALL SELECT (SELECT min(a.day) FROM assignments a WHERE a.lead_id = l.lead_id), 'a' FROM l
  UNION ALL SELECT CAST(appointment_at AS DATE), 'p' FROM l WHERE appointment_at IS NOT NULL
  UNION ALL SELECT CAST((SELECT min(changed_at) FROM status_log s WHERE s.lead_id = l.lead_id AND s.status = 'closed') AS DATE), 'x' FROM l),
g AS (SELECT day, count_if(s = 'c') c, count_if(s = 'q') q, count_if(s = 'a') a, count_if(s = 'p') p, count_if(s = 'x') x
      FROM ev WHERE day IS NOT NULL GROUP BY 1)
SELECT spine.day, coalesce(c, 0)::BIGINT AS created, coalesce(q, 0)::BIGINT AS qualified, coalesce(a, 0)::BIGINT AS assigned,
  coalesce(p, 0)::BIGINT AS appointments, coalesce(x, 0)::BIGINT AS closes
FROM spine LEFT JOIN g USING (day)
