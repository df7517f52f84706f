-- Popularity swings of 20 or more between consecutive chart days of a key.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
l AS (SELECT alternate_key, day, popularity,
             lag(day) OVER (PARTITION BY alternate_key ORDER BY day) AS prev_day,
             lag(popularity) OVER (PARTITION BY alternate_key ORDER BY day) AS prev_popularity FROM c)
SELECT alternate_key, day, prev_day, popularity, prev_popularity, popularity - prev_popularity AS change
FROM l WHERE prev_day IS NOT NULL AND abs(popularity - prev_popularity) >= 20
