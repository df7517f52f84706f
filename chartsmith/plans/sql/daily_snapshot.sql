-- Loadable snapshot rows of every process date, from the landed top-tracks responses.
WITH r AS (SELECT DISTINCT * FROM track_responses),
u AS (
  SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date
  FROM r
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.tracks') = 'ARRAY'
),
c AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY artist_id, country_code, process_date
                             ORDER BY fetched_at DESC, response_id DESC) = 1
),
e AS (
  SELECT c.process_date, c.country_code, c.fetched_at,
         json_extract(c.body, '$.tracks[' || s.pos || ']') AS t
  FROM c, (SELECT unnest(range(CAST(json_array_length(c.body, '$.tracks') AS BIGINT))) AS pos) s
),
f AS (
  SELECT process_date, country_code, fetched_at,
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
SELECT process_date, alternate_key, id_song, song_name, artist, album, popularity, duration_ms,
       song_link, country_code, CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS timestamp_
FROM v
QUALIFY count(*) OVER (PARTITION BY process_date, alternate_key) = 1
