-- channel_cohort_series: DuckDB statement over the tables registered as views under their own names.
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
l AS (SELECT d.*, CAST(created_at AS DATE) AS day,
        lead_id IN (SELECT lead_id FROM assignments) AS has_asg,
        lead_id IN (SELECT lead_id FROM status_log WHERE status = 'closed') AS has_close
      FROM d WHERE contains(lower(campaign_tag), 'newchannel')),
g AS (SELECT day, count(*) AS created, count(first_qualified_at) AS qualified, count_if(has_asg) AS assigned,
        count(appointment_at) AS appointments, count_if(has_close) AS closes FROM l GROUP BY 1)
SELECT spine.day, coalesce(created, 0)::BIGINT AS created, coalesce(qualified, 0)::BIGINT AS qualified,
  coalesce(assigned, 0)::BIGINT AS assigned, coalesce(appointments, 0)::BIGINT AS appointments, coalesce(closes, 0)::BIGINT AS closes
FROM spine LEFT JOIN g USING (day)
