-- Positional market labels of 2024-03-01 entries against the carried market.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), c AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY artist_id, country_code, process_date ORDER BY fetched_at DESC, response_id DESC) = 1),
cd AS (SELECT * FROM c WHERE process_date = DATE '2024-03-01'),
m AS (SELECT cc.country_code, row_number() OVER (ORDER BY mp.p NULLS LAST, cc.country_code) - 1 AS m_idx
      FROM (SELECT DISTINCT country_code FROM cd) cc
      LEFT JOIN (SELECT country_code, min(market_pos) AS p FROM market_codes GROUP BY 1) mp USING (country_code)),
a AS (SELECT count(DISTINCT artist_id) AS n FROM cd),
e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM cd x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s),
n AS (SELECT e.*, m.m_idx, row_number() OVER (ORDER BY m.m_idx, e.artist_id, e.track_pos) AS row_idx
      FROM e JOIN m USING (country_code))
SELECT row_idx, response_id, n.country_code AS carried_code, m2.country_code AS positional_code,
       m2.country_code IS NULL OR m2.country_code <> n.country_code AS mismatch
FROM n CROSS JOIN a LEFT JOIN m m2 ON m2.m_idx = (n.row_idx - 1) // (a.n * 10)
