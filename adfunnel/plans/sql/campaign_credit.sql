-- campaign_credit: DuckDB statement over the tables registered as views under their own names.
WITH RECURSIVE d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY
      ((first_qualified_at IS NOT NULL)::INT + (priced_at IS NOT NULL)::INT + (first_assigned_at IS NOT NULL)::INT
       + (appointment_at IS NOT NULL)::INT + (closed_at IS NOT NULL)::INT) DESC,
      closed_at DESC NULLS LAST, appointment_at DESC NULLS LAST, first_assigned_at DESC NULLS LAST,
      priced_at DESC NULLS LAST, first_qualified_at DESC NULLS LAST, created_at DESC NULLS LAST,
      campaign_tag DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, utm_source DESC NULLS LAST,
      source_id DESC NULLS LAST, in_zone DESC NULLS LAST) AS rn
    FROM leads) WHERE rn = 1),
e AS (SELECT lead_id, 'p' || trim(phone) AS k FROM d WHERE trim(phone) <> ''
      UNION SELECT lead_id, 'e' || lower(trim(email)) FROM d WHERE trim(email) <> ''),
link AS (SELECT DISTINCT a.lead_id AS x, b.lead_id AS y FROM e a JOIN e b USING (k)),
reach(x, y) AS (SELECT lead_id, lead_id FROM d UNION SELECT reach.x, link.y FROM reach JOIN link ON link.x = reach.y),
comp AS (SELECT x AS lead_id, min(y) AS component_id FROM reach GROUP BY 1),
p AS (SELECT d.lead_id, d.created_at, CASE WHEN coalesce(campaign_tag, '') IN ('', 'xxxxx') THEN '(untagged)' ELSE campaign_tag END AS campaign,
    CASE WHEN count(*) OVER (PARTITION BY component_id) > 20 THEN -d.lead_id - 1 ELSE component_id END AS person
  FROM d JOIN comp ON comp.lead_id = d.lead_id),
t AS (SELECT c.lead_id, o.campaign, o.lead_id = c.lead_id AS own, count(*) OVER (PARTITION BY c.lead_id) AS n,
    row_number() OVER (PARTITION BY c.lead_id ORDER BY o.created_at, o.lead_id) AS place
  FROM p c JOIN p o ON o.person = c.person AND (o.created_at, o.lead_id) <= (c.created_at, c.lead_id)
    AND c.created_at::DATE - o.created_at::DATE <= 180
  WHERE c.lead_id IN (SELECT lead_id FROM status_log WHERE status = 'closed'))
SELECT campaign, count(*) FILTER (own) AS last_touch, count(*) FILTER (place = 1) AS first_touch, sum(1.0::DOUBLE / n) AS shared FROM t GROUP BY 1
