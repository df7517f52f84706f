-- Order in which markets first charted each track.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
f AS (SELECT id_song, country_code, min(day) AS first_day FROM c GROUP BY ALL)
SELECT id_song, country_code, first_day,
       CAST(row_number() OVER (PARTITION BY id_song ORDER BY first_day, country_code) AS INTEGER) AS entry_rank
FROM f
