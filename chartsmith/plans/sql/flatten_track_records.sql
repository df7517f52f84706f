-- Every track element of every usable response as a typed record.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM u x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s), f AS (SELECT e.*, json_extract_string(t, '$.id') AS id_song, json_extract_string(t, '$.name') AS song_name, json_extract_string(t, '$.artists[0].name') AS artist, json_extract_string(t, '$.album.name') AS album, CASE WHEN json_type(t, '$.popularity') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.popularity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.popularity') AS INTEGER) END AS popularity, CASE WHEN json_type(t, '$.duration_ms') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.duration_ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.duration_ms') AS INTEGER) END AS duration_ms, json_extract_string(t, '$.external_urls.web') AS song_link FROM e)
SELECT response_id, track_pos, artist_id, country_code, fetched_at, id_song, song_name, artist, album,
       popularity, duration_ms, song_link FROM f
