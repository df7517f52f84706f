-- Each market's songs per week by summed popularity, with earlier positions.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
s AS (SELECT country_code, CAST(date_trunc('week', day) AS DATE) AS week, id_song, CAST(sum(popularity) AS BIGINT) AS points
      FROM c GROUP BY ALL),
n AS (SELECT country_code, CAST(date_trunc('week', day) AS DATE) AS week, id_song, song_name, artist FROM c
      QUALIFY row_number() OVER (PARTITION BY country_code, date_trunc('week', day), id_song
                                 ORDER BY timestamp_ DESC, alternate_key) = 1),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country_code, week ORDER BY points DESC) AS INTEGER) AS position FROM s)
SELECT r.country_code, r.week, r.id_song, n.song_name, n.artist, r.points, r.position, p.position AS prev_position,
       (SELECT min(b.position) FROM r b WHERE b.country_code = r.country_code AND b.id_song = r.id_song AND b.week <= r.week) AS peak_position,
       CAST((SELECT count(*) FROM r b WHERE b.country_code = r.country_code AND b.id_song = r.id_song AND b.week <= r.week) AS INTEGER) AS weeks_on_chart
FROM r JOIN n USING (country_code, week, id_song)
LEFT JOIN r p ON p.country_code = r.country_code AND p.id_song = r.id_song AND p.week = r.week - 7
