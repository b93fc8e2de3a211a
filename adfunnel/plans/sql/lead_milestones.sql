-- lead_milestones: DuckDB statement over the tables registered as views under their own names.
WITH ids AS (SELECT DISTINCT lead_id FROM leads),
a AS (SELECT lead_id, min(day) AS first_assigned_day, count(DISTINCT day)::BIGINT AS assignment_days FROM assignments GROUP BY 1),
c AS (SELECT lead_id, min(changed_at) AS first_close_at, max(changed_at) AS last_close_at FROM status_log WHERE status = 'closed' GROUP BY 1)
SELECT ids.lead_id, a.first_assigned_day, coalesce(a.assignment_days, 0)::BIGINT AS assignment_days, c.first_close_at, c.last_close_at
FROM ids LEFT JOIN a USING (lead_id) LEFT JOIN c USING (lead_id)
