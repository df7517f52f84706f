-- NULLs and over-long values per process date and column among chosen entries.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), c AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY artist_id, country_code, process_date ORDER BY fetched_at DESC, response_id DESC) = 1), e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM c x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s), f AS (SELECT e.*, json_extract_string(t, '$.id') AS id_song, json_extract_string(t, '$.name') AS song_name, json_extract_string(t, '$.artists[0].name') AS artist, json_extract_string(t, '$.album.name') AS album, CASE WHEN json_type(t, '$.popularity') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.popularity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.popularity') AS INTEGER) END AS popularity, CASE WHEN json_type(t, '$.duration_ms') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.duration_ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.duration_ms') AS INTEGER) END AS duration_ms, json_extract_string(t, '$.external_urls.web') AS song_link FROM e)
SELECT process_date, 'id_song' AS column_name, count(*) FILTER (WHERE id_song IS NULL) AS null_count, count(*) FILTER (WHERE length(id_song) > 250) AS over_length FROM f GROUP BY process_date UNION ALL SELECT process_date, 'song_name' AS column_name, count(*) FILTER (WHERE song_name IS NULL) AS null_count, count(*) FILTER (WHERE length(song_name) > 250) AS over_length FROM f GROUP BY process_date UNION ALL SELECT process_date, 'artist' AS column_name, count(*) FILTER (WHERE artist IS NULL) AS null_count, count(*) FILTER (WHERE length(artist) > 250) AS over_length FROM f GROUP BY process_date UNION ALL SELECT process_date, 'album' AS column_name, count(*) FILTER (WHERE album IS NULL) AS null_count, count(*) FILTER (WHERE length(album) > 150) AS over_length FROM f GROUP BY process_date UNION ALL SELECT process_date, 'popularity' AS column_name, count(*) FILTER (WHERE popularity IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length FROM f GROUP BY process_date UNION ALL SELECT process_date, 'duration_ms' AS column_name, count(*) FILTER (WHERE duration_ms IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length FROM f GROUP BY process_date UNION ALL SELECT process_date, 'song_link' AS column_name, count(*) FILTER (WHERE song_link IS NULL) AS null_count, count(*) FILTER (WHERE length(song_link) > 250) AS over_length FROM f GROUP BY process_date UNION ALL SELECT process_date, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS null_count, count(*) FILTER (WHERE length(country_code) > 2) AS over_length FROM f GROUP BY process_date
