-- First 20 history rows in a fixed order.
SELECT CAST(row_number() OVER (ORDER BY timestamp_, alternate_key, id_song, song_name, artist, album,
                                   popularity NULLS FIRST, duration_ms NULLS FIRST, song_link, country_code) AS INTEGER) AS position,
       alternate_key, timestamp_, id_song, song_name, popularity, country_code
FROM song_history
ORDER BY timestamp_, alternate_key, id_song, song_name, artist, album, popularity NULLS FIRST,
         duration_ms NULLS FIRST, song_link, country_code
LIMIT 20
