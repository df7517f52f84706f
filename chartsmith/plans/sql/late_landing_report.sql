-- How late calls reached the landing area, per process date.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM track_responses)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS process_date, count(*) AS responses,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000) AS very_late,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(timezone('UTC', fetched_at) AS DATE)) AS after_day
FROM r GROUP BY 1
