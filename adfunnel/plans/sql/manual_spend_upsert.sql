-- manual_spend_upsert: DuckDB statement over the tables registered as views under their own names.
SELECT day, campaign, platform, campaign_norm, spend_local, fx_rate, clicks, impressions, loaded_at, loaded_by, product,
  medium, acquisition_channel FROM (
  SELECT *, row_number() OVER (PARTITION BY day, campaign ORDER BY loaded_at DESC) AS rn FROM manual_spend) WHERE rn = 1
