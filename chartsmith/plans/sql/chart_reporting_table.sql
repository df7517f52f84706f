-- Chart history with artists, release dates, and the catalog's genres and followers at each load.
WITH r AS (SELECT DISTINCT * FROM track_responses
      WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                           AND json_type(body, '$.tracks') = 'ARRAY' END, false)),
e AS (SELECT r.response_id, r.artist_id, r.country_code, r.fetched_at, s.pos,
             json_extract(r.body, '$.tracks[' || s.pos || ']') AS t
      FROM r, (SELECT unnest(range(CAST(json_array_length(r.body, '$.tracks') AS BIGINT))) AS pos) s),
c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
d AS (SELECT json_extract_string(t, '$.id') AS id_song, json_extract_string(t, '$.artists[0].id') AS artist_id,
             json_extract_string(t, '$.album.release_date') AS release_date
      FROM e WHERE json_extract_string(t, '$.id') IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY json_extract_string(t, '$.id')
                                 ORDER BY fetched_at DESC, response_id DESC, pos) = 1),
v AS (SELECT DISTINCT ON (artist_id, updated_at) artist_id, CAST(timezone('UTC', updated_at) AS TIMESTAMP) AS since, genres, followers
      FROM catalog_artists),
j AS (SELECT c.alternate_key, c.day, c.id_song, c.country_code, c.popularity, d.artist_id, d.release_date, c.timestamp_
      FROM c LEFT JOIN d USING (id_song))
SELECT j.alternate_key, j.day, j.id_song, j.country_code, j.popularity, j.artist_id, j.release_date, v.genres, v.followers
FROM j ASOF LEFT JOIN v ON j.artist_id = v.artist_id AND j.timestamp_ >= v.since
