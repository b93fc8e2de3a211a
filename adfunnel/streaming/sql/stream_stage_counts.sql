-- stream_stage_counts: DuckDB statement over the tables registered as views under their own names.
WITH ev AS (
  SELECT lead_id, 'created' AS stage, CAST(created_at AS DATE) AS day FROM leads
  UNION ALL SELECT lead_id, 'qualified', CAST(priced_at AS DATE) FROM leads
  UNION ALL SELECT lead_id, 'assigned', CAST(first_assigned_at AS DATE) FROM leads
  UNION ALL SELECT lead_id, 'appointment', CAST(appointment_at AS DATE) FROM leads
  UNION ALL SELECT lead_id, 'closed', CAST(closed_at AS DATE) FROM leads),
f AS (SELECT lead_id, stage, min(day) AS day FROM ev WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT day, stage, count(*)::BIGINT AS leads FROM f GROUP BY 1, 2
