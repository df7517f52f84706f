-- Outcome of decoding each status-200 body against the track schema.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM track_responses WHERE status = 200),
p AS (SELECT response_id, body,
             CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
                  WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.tracks'), '') <> 'ARRAY' THEN 'no_tracks'
                  ELSE 'array' END AS o FROM r),
e AS (SELECT p.response_id, json_extract(p.body, '$.tracks[' || s.pos || ']') AS t
      FROM p, (SELECT unnest(range(CAST(json_array_length(p.body, '$.tracks') AS BIGINT))) AS pos) s WHERE p.o = 'array'),
b AS (SELECT DISTINCT response_id FROM e
      WHERE (coalesce(json_type(t, '$.popularity'), 'NULL') <> 'NULL' AND CASE WHEN json_type(t, '$.popularity') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.popularity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.popularity') AS INTEGER) END IS NULL)
         OR (coalesce(json_type(t, '$.duration_ms'), 'NULL') <> 'NULL' AND CASE WHEN json_type(t, '$.duration_ms') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(t, '$.duration_ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(t, '$.duration_ms') AS INTEGER) END IS NULL))
SELECT response_id,
       CASE WHEN o <> 'array' THEN o WHEN response_id IN (SELECT response_id FROM b) THEN 'bad_value' ELSE 'ok' END AS outcome,
       CASE WHEN o = 'array' THEN CAST(json_array_length(body, '$.tracks') AS INTEGER) END AS n_tracks
FROM p
