-- Chart activity by market and month, with market subtotals and a grand total.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
m AS (SELECT *, date_trunc('month', day)::DATE AS month FROM c)
SELECT CASE grouping(country_code, month) WHEN 0 THEN 'market_month' WHEN 1 THEN 'market' ELSE 'all' END AS level,
       country_code, month, count(*) AS rows, count(DISTINCT id_song) AS tracks,
       count(DISTINCT artist) AS artists, avg(popularity) AS avg_popularity
FROM m GROUP BY ROLLUP (country_code, month)
