-- Whether each process date passes the load gates.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY artist_id, country_code, process_date
                                               ORDER BY fetched_at DESC, response_id DESC) = 1),
d AS (SELECT process_date,
             count(*) FILTER (WHERE status IS NULL OR status <> 200) AS bad_status,
             count(*) FILTER (WHERE status = 200 AND NOT (coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false))) AS bad_body
      FROM l GROUP BY process_date),
u AS (SELECT * FROM l WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM u x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s), f AS (SELECT e.*, json_extract_string(t, '$.id') AS id_song, json_extract_string(t, '$.name') AS song_name, json_extract_string(t, '$.artists[0].name') AS artist, json_extract_string(t, '$.album.name') AS album, CASE WHEN json_type(t, '$.popularity') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.popularity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.popularity') AS INTEGER) END AS popularity, CASE WHEN json_type(t, '$.duration_ms') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.duration_ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.duration_ms') AS INTEGER) END AS duration_ms, json_extract_string(t, '$.external_urls.web') AS song_link FROM e), k AS (SELECT f.*, id_song || country_code AS alternate_key, CASE WHEN id_song IS NULL OR song_name IS NULL OR artist IS NULL OR album IS NULL OR duration_ms IS NULL OR song_link IS NULL OR (popularity IS NULL AND coalesce(json_type(t, '$.popularity'), 'NULL') = 'NULL') THEN 'null' WHEN popularity IS NULL THEN 'type' WHEN length(id_song) > 250 OR length(song_name) > 250 OR length(artist) > 250 OR length(album) > 150 OR length(song_link) > 250 THEN 'length' END AS r0 FROM f), v AS (SELECT k.*, CASE WHEN r0 IS NULL AND count(*) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY process_date, alternate_key) > 1 THEN 'duplicate' ELSE r0 END AS reason FROM k),
x AS (SELECT process_date, count(*) AS rows, count(*) FILTER (WHERE reason IN ('null', 'type', 'length')) AS bad_rows FROM v GROUP BY 1),
y AS (SELECT process_date, count(*) AS dup_keys FROM (SELECT process_date, alternate_key FROM v WHERE alternate_key IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1) GROUP BY 1)
SELECT d.process_date, bad_status, bad_body, coalesce(rows, 0) AS rows, coalesce(bad_rows, 0) AS bad_rows,
       coalesce(dup_keys, 0) AS dup_keys,
       coalesce(rows, 0) > 0 AND bad_status = 0 AND bad_body = 0 AND coalesce(bad_rows, 0) = 0 AND coalesce(dup_keys, 0) = 0 AS passes
FROM d LEFT JOIN x USING (process_date) LEFT JOIN y USING (process_date)
