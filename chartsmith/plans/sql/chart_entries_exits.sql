-- Tracks entering or leaving an (artist, market) chart between consecutive chart days.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
s AS (SELECT DISTINCT artist, country_code, day, id_song FROM c),
d AS (SELECT DISTINCT artist, country_code, day FROM c),
p AS (SELECT artist, country_code, day, lag(day) OVER (PARTITION BY artist, country_code ORDER BY day) AS prev_day FROM d)
SELECT s.artist, s.country_code, s.day, s.id_song, p.prev_day, 'entered' AS change
FROM s JOIN p USING (artist, country_code, day)
WHERE p.prev_day IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s s2 WHERE s2.artist = s.artist AND s2.country_code = s.country_code
    AND s2.day = p.prev_day AND s2.id_song = s.id_song)
UNION ALL
SELECT s.artist, s.country_code, p.day, s.id_song, p.prev_day, 'exited' AS change
FROM p JOIN s ON s.artist = p.artist AND s.country_code = p.country_code AND s.day = p.prev_day
WHERE NOT EXISTS (
  SELECT 1 FROM s s2 WHERE s2.artist = s.artist AND s2.country_code = s.country_code
    AND s2.day = p.day AND s2.id_song = s.id_song)
