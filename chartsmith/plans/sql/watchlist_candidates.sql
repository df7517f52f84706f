-- Artists credited on landed tracks but never requested.
WITH r AS (SELECT DISTINCT * FROM track_responses
      WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                           AND json_type(body, '$.tracks') = 'ARRAY' END, false)),
e AS (SELECT r.response_id, r.artist_id, r.country_code, r.fetched_at, s.pos,
             json_extract(r.body, '$.tracks[' || s.pos || ']') AS t
      FROM r, (SELECT unnest(range(CAST(json_array_length(r.body, '$.tracks') AS BIGINT))) AS pos) s),
a AS (SELECT e.*, json_extract_string(t, '$.artists[' || s.i || '].id') AS credited
      FROM e, (SELECT unnest(range(CAST(coalesce(json_array_length(e.t, '$.artists'), 0) AS BIGINT))) AS i) s)
SELECT credited AS artist_id,
       (SELECT max_by(name, updated_at) FROM catalog_artists k WHERE k.artist_id = credited) AS name,
       count(DISTINCT json_extract_string(t, '$.id')) AS tracks, count(DISTINCT country_code) AS markets,
       count(DISTINCT artist_id) AS watched_artists
FROM a WHERE credited IS NOT NULL
  AND credited NOT IN (SELECT artist_id FROM track_responses WHERE artist_id IS NOT NULL)
GROUP BY credited
