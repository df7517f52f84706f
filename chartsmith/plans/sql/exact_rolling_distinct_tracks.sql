-- Distinct track ids of each market in the 28 days that end with each of its days with entries.
WITH u AS (SELECT country_code, CAST(timezone('UTC', fetched_at) AS DATE) AS day, body FROM track_responses WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)),
e AS (SELECT country_code, day, unnest(json_extract(body, '$.tracks[*]')) AS t FROM u),
i AS (SELECT DISTINCT country_code, day, json_extract_string(t, '$.id') AS id FROM e),
d AS (SELECT DISTINCT country_code, day FROM i)
SELECT d.country_code, d.day AS process_date, count(DISTINCT i.id) AS tracks FROM d JOIN i ON i.country_code = d.country_code AND i.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
