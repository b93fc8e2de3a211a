-- cumulative_cost: DuckDB statement over the tables registered as views under their own names.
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
flags AS (
  SELECT TRY_CAST(trim(lead_id) AS BIGINT) AS lid,
         bool_or(ask_price IS NOT NULL) AS priced,
         first(ad ORDER BY (ask_price IS NULL), deal_id) AS ad_raw
  FROM crm_deals WHERE regexp_full_match(trim(lead_id), '[0-9]+') AND TRY_CAST(trim(lead_id) AS BIGINT) IS NOT NULL
  GROUP BY 1),
fl AS (SELECT lid, priced, CASE WHEN trim(ad_raw) IS NULL OR trim(ad_raw) = '' THEN '(no ad)' ELSE trim(ad_raw) END AS ad
       FROM flags),
arms(arm, campaign) AS (VALUES ('A', 'FB_Web_Conv_MX_TrialA'), ('B', 'acme-web-mta-mx-trialb')),
spine AS (SELECT CAST(range AS DATE) AS day, arm, campaign FROM range(DATE '2026-03-01', DATE '2026-05-01', INTERVAL 1 DAY), arms),
media AS (SELECT a.day, arms.arm, sum(coalesce(a.spend, 0)) AS spend, sum(coalesce(a.impressions, 0)) AS imp,
            sum(coalesce(a.clicks, 0)) AS clk FROM ad_spend a JOIN arms ON a.campaign = arms.campaign GROUP BY 1, 2),
l AS (SELECT d.*, arms.arm FROM d JOIN arms ON d.campaign_tag = arms.campaign WHERE CAST(d.created_at AS DATE) >= DATE '2026-03-01'),
rep AS (SELECT a.lead_id, EXISTS (SELECT 1 FROM d b WHERE b.phone = a.phone AND a.phone IS NOT NULL AND a.phone <> ''
          AND b.lead_id <> a.lead_id AND date_diff('day', CAST(b.created_at AS DATE), CAST(a.created_at AS DATE)) BETWEEN 1 AND 180) AS r
        FROM l a),
asg AS (SELECT lead_id, min(day) AS d FROM assignments GROUP BY 1),
cls AS (SELECT lead_id, min(changed_at) AS t FROM status_log WHERE status = 'closed' GROUP BY 1),
x AS (SELECT l.*, rep.r, coalesce(fl.priced, false) AS priced, asg.d AS asg_day, CAST(cls.t AS DATE) AS close_day,
        least(CAST(l.priced_at AS DATE), CAST(l.first_qualified_at AS DATE)) AS broad
      FROM l JOIN rep USING (lead_id) LEFT JOIN fl ON fl.lid = l.lead_id LEFT JOIN asg USING (lead_id) LEFT JOIN cls USING (lead_id)),
cr AS (SELECT CAST(created_at AS DATE) AS day, arm, count(*) AS leads, count_if(in_zone = 0) AS ooz, count_if(r) AS reps,
         count_if(priced) AS wp FROM x GROUP BY 1, 2),
ev AS (SELECT CAST(priced_at AS DATE) AS day, arm, 'q' AS s FROM x
  UNION ALL SELECT broad, arm, 'b' FROM x
  UNION ALL SELECT CASE WHEN priced_at IS NULL THEN broad END, arm, 'o' FROM x
  UNION ALL SELECT asg_day, arm, 'a' FROM x
  UNION ALL SELECT CAST(appointment_at AS DATE), arm, 'p' FROM x
  UNION ALL SELECT close_day, arm, 'c' FROM x),
evc AS (SELECT day, arm, count_if(s = 'q') AS q, count_if(s = 'b') AS qb, count_if(s = 'o') AS qo, count_if(s = 'a') AS a,
          count_if(s = 'p') AS p, count_if(s = 'c') AS c FROM ev WHERE day IS NOT NULL GROUP BY 1, 2),
daily AS (
  SELECT spine.day, spine.arm, spine.campaign, CAST(coalesce(media.spend, 0) AS DECIMAL(38,4)) AS spend,
    coalesce(media.imp, 0)::BIGINT AS impressions, coalesce(media.clk, 0)::BIGINT AS clicks,
    coalesce(cr.leads, 0)::BIGINT AS leads, coalesce(cr.ooz, 0)::BIGINT AS out_of_zone, coalesce(cr.reps, 0)::BIGINT AS repeats,
    coalesce(cr.wp, 0)::BIGINT AS with_price, coalesce(evc.q, 0)::BIGINT AS qualified, coalesce(evc.qb, 0)::BIGINT AS qualified_broad,
    coalesce(evc.qo, 0)::BIGINT AS qualified_broad_only, coalesce(evc.a, 0)::BIGINT AS assigned,
    coalesce(evc.p, 0)::BIGINT AS appointments, coalesce(evc.c, 0)::BIGINT AS closes
  FROM spine LEFT JOIN media USING (day, arm) LEFT JOIN cr USING (day, arm) LEFT JOIN evc USING (day, arm)),
c AS (SELECT day, arm, sum(spend) OVER (PARTITION BY arm ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs,
        sum(qualified) OVER (PARTITION BY arm ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cq
      FROM daily WHERE day >= DATE '2026-03-02')
SELECT day, arm, CAST(cs AS DECIMAL(38,4)) AS cum_spend, cq::BIGINT AS cum_qualified, cs::DOUBLE / nullif(cq, 0) AS cum_cpql FROM c
