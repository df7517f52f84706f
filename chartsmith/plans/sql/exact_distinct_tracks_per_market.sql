-- Exact number of distinct track ids per market.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM u x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s)
SELECT country_code, count(DISTINCT json_extract_string(t, '$.id')) AS tracks FROM e GROUP BY country_code
