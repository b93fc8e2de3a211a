-- load_dictionary: DuckDB statement over the tables registered as views under their own names.
SELECT nullif(campaign_tag, '') AS campaign_tag, nullif(campaign, '') AS campaign, nullif(channel, '') AS channel,
       nullif(medium, '') AS medium, nullif(platform, '') AS platform, nullif(media, '') AS media
FROM campaign_dict WHERE nullif(campaign_tag, '') IS NOT NULL OR nullif(campaign, '') IS NOT NULL
