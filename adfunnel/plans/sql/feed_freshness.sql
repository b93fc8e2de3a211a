-- feed_freshness: DuckDB statement over the tables registered as views under their own names.
WITH f(feed) AS (VALUES ('facebook'), ('google'), ('tiktok'), ('bing'), ('newchannel')),
l AS (SELECT lower(trim(platform)) AS feed, max(day) AS last_day FROM ad_spend GROUP BY 1)
SELECT f.feed, l.last_day, (l.last_day IS NULL OR l.last_day < DATE '2026-05-01' - 1) AS stale FROM f LEFT JOIN l USING (feed)
