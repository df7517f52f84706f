-- The 100 tracks with the most chart rows.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
t AS (SELECT id_song, count(*) AS rows, CAST(count(DISTINCT country_code) AS INTEGER) AS markets,
             CAST(count(DISTINCT day) AS INTEGER) AS days FROM c GROUP BY id_song)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, id_song) AS INTEGER) AS place, id_song, rows, markets, days
FROM t ORDER BY rows DESC, id_song LIMIT 100
