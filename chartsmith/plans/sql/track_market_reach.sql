-- Markets per track and day.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
)
SELECT id_song, day, CAST(count(DISTINCT country_code) AS INTEGER) AS markets,
       avg(popularity) AS avg_popularity, arg_min(song_name, country_code) AS song_name
FROM c GROUP BY id_song, day
