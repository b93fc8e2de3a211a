-- convert_local_spend: DuckDB statement over the tables registered as views under their own names.
SELECT day, platform, campaign, loaded_at, CAST(round(spend_local / fx_rate, 2) AS DECIMAL(18,2)) AS spend,
  coalesce(clicks, 0)::BIGINT AS clicks, coalesce(impressions, 0)::BIGINT AS impressions
FROM manual_spend WHERE day IS NOT NULL AND spend_local IS NOT NULL AND fx_rate > 0
