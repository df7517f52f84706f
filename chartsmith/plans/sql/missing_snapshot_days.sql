-- Days without a usable response per artist and market.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)),
d AS (SELECT DISTINCT artist_id, country_code, process_date FROM u),
g AS (SELECT *, process_date - lag(process_date) OVER (PARTITION BY artist_id, country_code ORDER BY process_date) - 1 AS gap FROM d)
SELECT artist_id, country_code, min(process_date) AS first_day, max(process_date) AS last_day,
       CAST(count(*) AS INTEGER) AS days_present,
       CAST(max(process_date) - min(process_date) + 1 - count(*) AS INTEGER) AS days_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY artist_id, country_code
