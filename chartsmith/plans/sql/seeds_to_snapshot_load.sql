-- The snapshot of every resolved seed artist in every valid market, from the latest usable answers.
WITH s AS (SELECT * FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.artists.items') = 'ARRAY'),
l AS (SELECT * FROM s WHERE json_array_length(body, '$.artists.items') > 0
      QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY requested_at DESC, search_id DESC) = 1),
a AS (SELECT DISTINCT json_extract_string(body, '$.artists.items[0].id') AS artist_id FROM l
      WHERE query_name IN (SELECT name FROM seed_artists WHERE name IS NOT NULL)),
m AS (SELECT DISTINCT country_code FROM market_codes WHERE regexp_full_match(country_code, '[A-Z]{2}')),
r AS (SELECT t.* FROM track_responses t JOIN a USING (artist_id) JOIN m USING (country_code)
      WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                           AND json_type(body, '$.tracks') = 'ARRAY' END, false)
      QUALIFY row_number() OVER (PARTITION BY artist_id, country_code ORDER BY fetched_at DESC, response_id DESC) = 1),
e AS (SELECT r.country_code, json_extract(r.body, '$.tracks[' || s.pos || ']') AS t
      FROM r, (SELECT unnest(range(CAST(json_array_length(r.body, '$.tracks') AS BIGINT))) AS pos) s),
f AS (
  SELECT country_code,
         json_extract_string(t, '$.id') AS id_song,
         json_extract_string(t, '$.name') AS song_name,
         json_extract_string(t, '$.artists[0].name') AS artist,
         json_extract_string(t, '$.album.name') AS album,
         CASE WHEN json_type(t, '$.popularity') IN ('BIGINT', 'UBIGINT')
               AND CAST(json_extract_string(t, '$.popularity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(t, '$.popularity') AS INTEGER) END AS popularity,
         CASE WHEN json_type(t, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
               AND CAST(json_extract_string(t, '$.duration_ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(t, '$.duration_ms') AS INTEGER) END AS duration_ms,
         json_extract_string(t, '$.external_urls.web') AS song_link
  FROM e
),
v AS (
  SELECT *, id_song || country_code AS alternate_key FROM f
  WHERE id_song IS NOT NULL AND song_name IS NOT NULL AND artist IS NOT NULL AND album IS NOT NULL
    AND popularity IS NOT NULL AND duration_ms IS NOT NULL AND song_link IS NOT NULL
    AND length(id_song) <= 250 AND length(song_name) <= 250 AND length(artist) <= 250
    AND length(album) <= 150 AND length(song_link) <= 250
)
SELECT id_song, song_name, artist, album, popularity, duration_ms, song_link, country_code,
       TIMESTAMP '2025-01-01 00:00:00' AS timestamp_, alternate_key
FROM v QUALIFY count(*) OVER (PARTITION BY alternate_key) = 1
