-- Days from each track's album release (latest landed entry with a full date) to its first chart day.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM track_responses
           WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                                AND json_type(body, '$.tracks') = 'ARRAY' END, false)),
e AS (SELECT r.response_id, r.fetched_at, json_extract(r.body, '$.tracks[' || s.pos || ']') AS t
      FROM r, (SELECT unnest(range(CAST(json_array_length(r.body, '$.tracks') AS BIGINT))) AS pos) s),
d AS (SELECT json_extract_string(t, '$.id') AS id_song, fetched_at, response_id,
             TRY_CAST(json_extract_string(t, '$.album.release_date') AS DATE) AS released FROM e),
v AS (SELECT * FROM d WHERE id_song IS NOT NULL AND released IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_song ORDER BY fetched_at DESC, response_id DESC) = 1),
c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
f AS (SELECT id_song, min(day) AS first_chart_day FROM c GROUP BY id_song)
SELECT v.id_song, v.released, f.first_chart_day, CAST(f.first_chart_day - v.released AS INTEGER) AS lag_days
FROM v JOIN f USING (id_song)
