-- Share of each genre among a market's entries.
WITH r AS (SELECT DISTINCT ON (response_id) *, CAST(timezone('UTC', fetched_at) AS DATE) AS process_date FROM track_responses), u AS (SELECT * FROM r WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY' END, false)), e AS (SELECT x.response_id, x.artist_id, x.country_code, x.fetched_at, x.process_date, CAST(s.pos AS INTEGER) AS track_pos, json_extract(x.body, '$.tracks[' || s.pos || ']') AS t FROM u x, (SELECT unnest(range(CAST(json_array_length(x.body, '$.tracks') AS BIGINT))) AS pos) s),
g AS (SELECT artist_id, genres FROM catalog_artists QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC) = 1),
x AS (SELECT e.country_code, CASE WHEN g.genres IS NULL OR len(g.genres) = 0 THEN ['unknown'] ELSE list_distinct(g.genres) END AS gs
      FROM e LEFT JOIN g USING (artist_id)),
y AS (SELECT country_code, unnest(gs) AS genre FROM x),
t AS (SELECT country_code, count(*) AS total FROM e GROUP BY 1)
SELECT country_code, genre, count(*) AS entries, count(*) / any_value(total) AS share
FROM y JOIN t USING (country_code) GROUP BY country_code, genre
