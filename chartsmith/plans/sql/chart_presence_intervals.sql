-- Runs of consecutive chart days per alternate_key.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
g AS (SELECT alternate_key, day, popularity,
             day - CAST(row_number() OVER (PARTITION BY alternate_key ORDER BY day) AS INTEGER) AS grp FROM c)
SELECT alternate_key, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days, max(popularity) AS max_popularity
FROM g GROUP BY alternate_key, grp
