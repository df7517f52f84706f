-- Calls and failures per UTC hour.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM track_responses)
SELECT date_trunc('hour', fetched_at) AS hour, count(*) AS calls,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       (count(*) - count(*) FILTER (WHERE status = 200)) / count(*) AS error_rate
FROM r GROUP BY 1
