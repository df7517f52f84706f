-- Calls rejected for their HTTP status, with the status class.
SELECT DISTINCT response_id, artist_id, country_code, fetched_at, status,
       CASE WHEN status IS NULL THEN 'timeout' WHEN status BETWEEN 400 AND 499 THEN 'client'
            WHEN status BETWEEN 500 AND 599 THEN 'server' ELSE 'other' END AS status_class
FROM track_responses WHERE status IS NULL OR status <> 200
