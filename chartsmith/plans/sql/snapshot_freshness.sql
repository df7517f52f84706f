-- Latest call and latest usable response per artist and market, lag behind the newest call.
WITH r AS (SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                       AND json_type(body, '$.tracks') = 'ARRAY' END, false) AS ok
           FROM track_responses),
p AS (SELECT artist_id, country_code, max(fetched_at) AS last_call,
             max(fetched_at) FILTER (WHERE ok) AS last_usable FROM r GROUP BY ALL)
SELECT artist_id, country_code, last_call, last_usable,
       (epoch_us((SELECT max(fetched_at) FROM r)) - epoch_us(last_usable)) / 3600000000.0 AS lag_hours,
       coalesce((epoch_us((SELECT max(fetched_at) FROM r)) - epoch_us(last_usable)) / 3600000000.0 > 48, true) AS stale
FROM p
