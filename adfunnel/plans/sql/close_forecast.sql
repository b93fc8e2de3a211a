-- close_forecast: DuckDB statement over the tables registered as views under their own names.
WITH m AS (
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
  , l AS (SELECT date_trunc('month', created_at)::DATE AS cohort_month, source_id, priced_at::DATE AS q,
      (SELECT min(day) FROM assignments a WHERE a.lead_id = d.lead_id) AS a,
      (SELECT min(changed_at)::DATE FROM status_log s WHERE s.lead_id = d.lead_id AND status = 'closed') AS c FROM d),
  ages AS (SELECT cohort_month, source_id, unnest(range(0, date_diff('month', cohort_month, DATE '2026-05-01'))) AS age
    FROM (SELECT DISTINCT cohort_month, source_id FROM l))
  SELECT g.cohort_month, g.source_id, g.age::INT AS age, count(*)::BIGINT AS leads,
    count(*) FILTER (q < g.cohort_month + to_months(g.age::INT + 1))::BIGINT AS qualified,
    count(*) FILTER (a < g.cohort_month + to_months(g.age::INT + 1))::BIGINT AS assigned,
    count(*) FILTER (c < g.cohort_month + to_months(g.age::INT + 1))::BIGINT AS closes,
    count(*) FILTER (c < g.cohort_month + to_months(g.age::INT + 1)) / count(*) AS close_rate
  FROM ages g JOIN l ON l.cohort_month = g.cohort_month AND l.source_id IS NOT DISTINCT FROM g.source_id GROUP BY 1, 2, 3),
g AS (SELECT a.source_id, a.age, sum(a.closes - b.closes) / sum(a.leads) AS gain FROM m a JOIN m b
    ON b.cohort_month = a.cohort_month AND b.source_id IS NOT DISTINCT FROM a.source_id AND b.age = a.age - 1
  WHERE a.age BETWEEN 1 AND 12 GROUP BY 1, 2),
n AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY cohort_month, source_id ORDER BY age DESC) = 1),
e AS (SELECT cohort_month, n.source_id, n.age, leads, closes, closes + leads * coalesce(sum(gain), 0) AS expected_closes
  FROM n LEFT JOIN g ON g.source_id IS NOT DISTINCT FROM n.source_id AND g.age > n.age GROUP BY cohort_month, n.source_id, n.age, leads, closes)
SELECT *, expected_closes / leads AS expected_rate FROM e
