-- unpivot_targets: DuckDB statement over the tables registered as views under their own names.
WITH c AS (SELECT sheet, "row", col, trim(value) AS v FROM sheet_cells WHERE sheet IN ('plan_assigned', 'plan_spend')),
tc AS (SELECT a.sheet, a.col, a.v AS segment FROM c a JOIN c b ON a.sheet = b.sheet AND a.col = b.col AND b."row" = 2 AND b.v = 'Target'
       WHERE a."row" = 1 AND a.v <> ''),
rws AS (SELECT DISTINCT sheet, "row" FROM c WHERE "row" >= 3),
marks AS (SELECT sheet, "row", CASE WHEN v = 'Annual' THEN 'year' WHEN v = 'Quarterly' THEN 'quarter' WHEN v = 'Monthly' THEN 'month'
            WHEN v = 'Weekly' THEN 'week' WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') OR v = '' THEN NULL ELSE '-' END AS mark
          FROM c WHERE col = 1 AND "row" >= 3),
sec AS (SELECT r.sheet, r."row", last_value(m.mark IGNORE NULLS) OVER (PARTITION BY r.sheet ORDER BY r."row"
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt FROM rws r LEFT JOIN marks m USING (sheet, "row")),
dts AS (SELECT sheet, "row", max(CASE WHEN col = 3 THEN TRY_CAST(v AS DATE) END) AS f, max(CASE WHEN col = 5 THEN TRY_CAST(v AS DATE) END) AS t
        FROM c WHERE col IN (3, 5) AND regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY 1, 2),
vals AS (SELECT c.sheet, c."row", tc.segment, CAST(c.v AS DECIMAL(38,9)) AS x FROM c JOIN tc USING (sheet, col)
         WHERE regexp_full_match(c.v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND CAST(c.v AS DECIMAL(38,9)) <> 0),
j AS (SELECT sec.pt, dts.f, dts.t, vals.segment, vals."row", vals.sheet = 'plan_spend' AS is_spend,
        CAST(round(CASE WHEN vals.sheet = 'plan_spend' THEN x * 1000 ELSE x END, 0) AS BIGINT) AS val
      FROM vals JOIN sec USING (sheet, "row") JOIN dts USING (sheet, "row")
      WHERE sec.pt IS NOT NULL AND sec.pt <> '-' AND dts.f IS NOT NULL AND dts.t IS NOT NULL)
SELECT pt AS period_type, f AS period_from, t AS period_to, segment,
  arg_max(val, "row") FILTER (WHERE NOT is_spend) AS assigned_target, arg_max(val, "row") FILTER (WHERE is_spend) AS spend_target
FROM j GROUP BY 1, 2, 3, 4
