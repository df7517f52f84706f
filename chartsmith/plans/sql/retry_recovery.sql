-- The first later success of the same request that day for each failed call.
WITH r AS (SELECT DISTINCT ON (response_id) response_id, artist_id, country_code, fetched_at, status,
                  CAST(timezone('UTC', fetched_at) AS DATE) AS d FROM track_responses),
j AS (SELECT f.response_id, f.status, f.fetched_at,
             arg_min(s.response_id, (s.fetched_at, s.response_id)) AS recovered_id, min(s.fetched_at) AS t2
      FROM r f LEFT JOIN r s ON s.artist_id = f.artist_id AND s.country_code = f.country_code AND s.d = f.d
                              AND s.status = 200 AND s.fetched_at > f.fetched_at
      WHERE f.status IS NULL OR f.status <> 200
      GROUP BY f.response_id, f.status, f.fetched_at)
SELECT response_id, status, recovered_id,
       CAST(floor((epoch_us(t2) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_s FROM j
