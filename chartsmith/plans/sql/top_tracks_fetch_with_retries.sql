-- The last answer of each request that is called until an answer is final, five times at most.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses),
n AS (SELECT *, row_number() OVER (PARTITION BY process_date, artist_id, country_code ORDER BY fetched_at, response_id) AS nth, coalesce(status NOT IN (401, 429) AND status < 500, false) AS final FROM r),
a AS (SELECT process_date, artist_id, country_code, count(*) AS n, coalesce(min(nth) FILTER (WHERE final AND nth <= 5), 5) AS attempts FROM n GROUP BY ALL)
SELECT process_date, artist_id, country_code, CAST(attempts AS INTEGER) AS attempts, response_id, status, body
FROM a JOIN n USING (process_date, artist_id, country_code) WHERE nth = least(attempts, a.n)
