-- Seed names that no search found a hit for.
WITH s AS (SELECT * FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.artists.items') = 'ARRAY'),
h AS (SELECT DISTINCT query_name FROM s WHERE json_array_length(body, '$.artists.items') > 0)
SELECT name, count(*) AS n_positions, min(artist_pos) AS first_pos
FROM seed_artists WHERE name IS NULL OR name NOT IN (SELECT query_name FROM h)
GROUP BY name
