-- complete_daily_spend: DuckDB statement over the tables registered as views under their own names.
WITH c AS (SELECT day, coalesce(nullif(lower(trim(platform)), ''), '(none)') AS platform, campaign, sum(spend)::DECIMAL(38,4) AS spend,
    sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions FROM ad_spend GROUP BY 1, 2, 3),
n AS (SELECT * FROM manual_spend QUALIFY row_number() OVER (PARTITION BY day, campaign ORDER BY loaded_at DESC) = 1),
m AS (SELECT day, coalesce(nullif(lower(trim(platform)), ''), '(none)') AS platform, campaign,
    round(spend_local / fx_rate, 2)::DECIMAL(38,4) AS spend, coalesce(clicks, 0)::BIGINT AS clicks,
    coalesce(impressions, 0)::BIGINT AS impressions FROM n WHERE spend_local IS NOT NULL AND fx_rate > 0)
SELECT *, 'connector' AS origin FROM c
UNION ALL SELECT *, 'manual' FROM m WHERE (day, platform) NOT IN (SELECT (day, platform) FROM c)
