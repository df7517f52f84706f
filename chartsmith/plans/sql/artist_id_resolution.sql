-- Each seed name resolved through the first hit of its latest parsable search.
WITH s AS (SELECT * FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.artists.items') = 'ARRAY'),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY requested_at DESC, search_id DESC) = 1)
SELECT a.artist_pos, a.name, json_extract_string(l.body, '$.artists.items[0].id') AS artist_id,
       json_extract_string(l.body, '$.artists.items[0].name') AS hit_name,
       json_extract_string(l.body, '$.artists.items[0].id') IS NOT NULL AS resolved
FROM seed_artists a LEFT JOIN l ON l.query_name = a.name
WHERE a.name IS NOT NULL
