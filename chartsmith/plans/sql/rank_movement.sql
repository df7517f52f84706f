-- Day-over-day rank change within artist and market.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
r AS (SELECT artist, country_code, day, id_song,
             row_number() OVER (PARTITION BY artist, country_code, day ORDER BY popularity DESC, id_song) AS rank FROM c),
d AS (SELECT DISTINCT artist, country_code, day FROM c),
p AS (SELECT *, lag(day) OVER (PARTITION BY artist, country_code ORDER BY day) AS prev_day FROM d)
SELECT r.artist, r.country_code, r.day, r.id_song, CAST(r.rank AS INTEGER) AS rank,
       CAST(r2.rank AS INTEGER) AS prev_rank, CAST(r2.rank - r.rank AS INTEGER) AS movement
FROM r JOIN p USING (artist, country_code, day)
LEFT JOIN r r2 ON r2.artist = r.artist AND r2.country_code = r.country_code AND r2.day = p.prev_day
  AND r2.id_song = r.id_song
