-- Distinct tracks credited to each pair of artists.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM u x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s),
a AS (SELECT DISTINCT json_extract_string(t, '$.id') AS id_song, unnest(json_extract_string(t, '$.artists[*].id')) AS artist_id FROM e),
b AS (SELECT * FROM a WHERE id_song IS NOT NULL AND artist_id IS NOT NULL)
SELECT x.artist_id AS artist_a, y.artist_id AS artist_b, count(DISTINCT x.id_song) AS tracks
FROM b x JOIN b y ON x.id_song = y.id_song AND x.artist_id < y.artist_id GROUP BY 1, 2
