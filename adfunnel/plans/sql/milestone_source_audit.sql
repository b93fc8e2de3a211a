-- milestone_source_audit: DuckDB statement over the tables registered as views under their own names.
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
, l AS (SELECT lead_id, source_id, first_assigned_at::DATE AS ra, closed_at::DATE AS rc,
    (SELECT min(day) FROM assignments a WHERE a.lead_id = d.lead_id) AS a,
    (SELECT min(changed_at)::DATE FROM status_log s WHERE s.lead_id = d.lead_id AND status = 'closed') AS c FROM d),
s AS (SELECT 'assigned' AS stage, source_id, ra AS r, a AS g FROM l UNION ALL SELECT 'closed', source_id, rc, c FROM l),
u AS (SELECT stage, strftime(r, '%Y-%m') AS month, source_id, 1 AS on_row, 0 AS in_log, (r IS NOT DISTINCT FROM g)::INT AS same,
        (g IS NULL)::INT AS row_only, 0 AS log_only FROM s WHERE r IS NOT NULL
      UNION ALL SELECT stage, strftime(g, '%Y-%m'), source_id, 0, 1, 0, 0, (r IS NULL)::INT FROM s WHERE g IS NOT NULL)
SELECT stage, month, source_id, sum(on_row)::BIGINT AS on_lead_row, sum(in_log)::BIGINT AS in_log, sum(same)::BIGINT AS same_day,
  sum(row_only)::BIGINT AS lead_row_only, sum(log_only)::BIGINT AS log_only,
  CASE WHEN sum(in_log) > 0 THEN sum(on_row) / sum(in_log) - 1 END AS excess FROM u GROUP BY 1, 2, 3
