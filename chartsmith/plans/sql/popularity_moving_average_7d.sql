-- Trailing seven-day average popularity per key.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
)
SELECT alternate_key, day,
       avg(popularity) OVER w AS avg_7d, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM c
WINDOW w AS (PARTITION BY alternate_key ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
