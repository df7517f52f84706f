-- Per process date: responses, usable, chosen, entries, valid, collided, loaded.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), c AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY artist_id, country_code, process_date ORDER BY fetched_at DESC, response_id DESC) = 1), e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM c x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s), f AS (SELECT e.*, json_extract_string(t, '$.id') AS id_song, json_extract_string(t, '$.name') AS song_name, json_extract_string(t, '$.artists[0].name') AS artist, json_extract_string(t, '$.album.name') AS album, CASE WHEN json_type(t, '$.popularity') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.popularity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.popularity') AS INTEGER) END AS popularity, CASE WHEN json_type(t, '$.duration_ms') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.duration_ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.duration_ms') AS INTEGER) END AS duration_ms, json_extract_string(t, '$.external_urls.web') AS song_link FROM e), k AS (SELECT f.*, id_song || country_code AS alternate_key, CASE WHEN id_song IS NULL OR song_name IS NULL OR artist IS NULL OR album IS NULL OR duration_ms IS NULL OR song_link IS NULL OR (popularity IS NULL AND coalesce(json_type(t, '$.popularity'), 'NULL') = 'NULL') THEN 'null' WHEN popularity IS NULL THEN 'type' WHEN length(id_song) > 250 OR length(song_name) > 250 OR length(artist) > 250 OR length(album) > 150 OR length(song_link) > 250 THEN 'length' END AS r0 FROM f), v AS (SELECT k.*, CASE WHEN r0 IS NULL AND count(*) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY process_date, alternate_key) > 1 THEN 'duplicate' ELSE r0 END AS reason FROM k),
a AS (SELECT process_date, count(*) AS responses,
             count(*) FILTER (WHERE coalesce(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false), false)) AS usable FROM r GROUP BY 1),
b AS (SELECT process_date, count(*) AS chosen FROM c GROUP BY 1),
x AS (SELECT process_date, count(*) AS entries,
             count(*) FILTER (WHERE reason IS NULL OR reason = 'duplicate') AS valid,
             count(*) FILTER (WHERE reason = 'duplicate') AS collided FROM v GROUP BY 1)
SELECT a.process_date, responses, usable, coalesce(chosen, 0) AS chosen, coalesce(entries, 0) AS entries,
       coalesce(valid, 0) AS valid, coalesce(collided, 0) AS collided, coalesce(valid, 0) - coalesce(collided, 0) AS loaded
FROM a LEFT JOIN b USING (process_date) LEFT JOIN x USING (process_date)
