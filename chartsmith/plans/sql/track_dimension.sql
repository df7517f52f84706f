-- One current record per track: attributes of its latest load (smallest market on ties).
WITH l AS (
  SELECT * FROM song_history
  QUALIFY row_number() OVER (PARTITION BY id_song ORDER BY timestamp_ DESC, country_code) = 1
),
a AS (SELECT id_song, min(timestamp_) AS first_loaded, max(timestamp_) AS last_loaded,
             CAST(count(DISTINCT country_code) AS INTEGER) AS markets FROM song_history GROUP BY id_song)
SELECT id_song, song_name, artist, album, duration_ms, song_link, first_loaded, last_loaded, markets
FROM l JOIN a USING (id_song)
