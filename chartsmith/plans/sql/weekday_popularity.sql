-- Chart rows and their mean popularity per market and weekday (1 is Monday).
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
)
SELECT country_code, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS rows, avg(popularity) AS avg_popularity
FROM c GROUP BY ALL
