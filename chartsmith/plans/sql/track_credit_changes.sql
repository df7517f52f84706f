-- Each distinct credit list of a track after its first, with artists added and removed.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM track_responses
           WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                                AND json_type(body, '$.tracks') = 'ARRAY' END, false)),
e AS (SELECT r.response_id, r.fetched_at, json_extract(r.body, '$.tracks[' || s.pos || ']') AS t
      FROM r, (SELECT unnest(range(CAST(json_array_length(r.body, '$.tracks') AS BIGINT))) AS pos) s),
c AS (SELECT json_extract_string(t, '$.id') AS id_song, fetched_at, response_id,
             list_sort(list_distinct(list_filter(coalesce(json_extract_string(t, '$.artists[*].id'), []),
                                                 lambda x: x IS NOT NULL))) AS credits FROM e),
s AS (SELECT id_song, credits, min((fetched_at, response_id)) AS f FROM c WHERE id_song IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(credits) OVER (PARTITION BY id_song ORDER BY f) AS prev FROM s)
SELECT id_song, f[1] AS first_seen, credits,
       list_sort(list_filter(credits, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(credits, x))) AS removed
FROM p WHERE prev IS NOT NULL
