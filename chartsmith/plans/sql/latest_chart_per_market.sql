-- Each market's chart on its latest day, ranked within artist.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
l AS (SELECT country_code, max(day) AS day FROM c GROUP BY country_code)
SELECT country_code, day, artist,
       CAST(row_number() OVER (PARTITION BY artist, country_code, day ORDER BY popularity DESC, id_song) AS INTEGER) AS rank,
       id_song, song_name, popularity
FROM c JOIN l USING (country_code, day)
