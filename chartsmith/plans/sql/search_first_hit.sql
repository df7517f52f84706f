-- The first item of each successful search.
WITH s AS (SELECT * FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.artists.items') = 'ARRAY')
SELECT DISTINCT search_id, query_name, json_extract_string(body, '$.artists.items[0].id') AS hit_id,
       json_extract_string(body, '$.artists.items[0].name') AS hit_name,
       CASE WHEN json_type(body, '$.artists.items[0].popularity') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(body, '$.artists.items[0].popularity') AS INTEGER) END AS hit_popularity,
       CAST(json_array_length(body, '$.artists.items') AS INTEGER) AS n_items
FROM s
