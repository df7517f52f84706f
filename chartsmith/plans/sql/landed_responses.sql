-- Each landed response once, with its UTC process date.
SELECT DISTINCT ON (response_id) response_id, artist_id, country_code, fetched_at, landed_at, status, body,
       CAST(timezone('UTC', fetched_at) AS DATE) AS process_date
FROM track_responses
