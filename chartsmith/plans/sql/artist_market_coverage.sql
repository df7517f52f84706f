-- Each artist's footprint in the chart history.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
)
SELECT artist, CAST(count(DISTINCT country_code) AS INTEGER) AS markets,
       CAST(count(DISTINCT day) AS INTEGER) AS days, CAST(count(DISTINCT id_song) AS INTEGER) AS tracks,
       min(day) AS first_day, max(day) AS last_day, count(*) AS rows
FROM c GROUP BY artist
