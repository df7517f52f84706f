-- Tracks holding at least 0.5% of all chart rows, with exact counts.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
)
SELECT id_song, count(*) AS rows FROM c GROUP BY id_song
HAVING count(*) >= 0.005 * (SELECT count(*) FROM c)
