-- Bursts of 429 rejections with gaps of at most ten minutes.
WITH r AS (SELECT DISTINCT ON (response_id) response_id, artist_id, fetched_at FROM track_responses WHERE status = 429),
g AS (SELECT *, CASE WHEN lag(fetched_at) OVER o IS NULL OR fetched_at - lag(fetched_at) OVER o > INTERVAL 10 MINUTE
                     THEN 1 ELSE 0 END AS s FROM r WINDOW o AS (ORDER BY fetched_at, response_id)),
h AS (SELECT *, sum(s) OVER (ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS b FROM g)
SELECT min(fetched_at) AS burst_start, max(fetched_at) AS burst_end, count(*) AS rejections,
       count(DISTINCT artist_id) AS artists FROM h GROUP BY b
