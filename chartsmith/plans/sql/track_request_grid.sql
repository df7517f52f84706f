-- Resolved artists crossed with valid markets.
WITH s AS (SELECT * FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.artists.items') = 'ARRAY'),
l AS (SELECT * FROM s WHERE json_array_length(body, '$.artists.items') > 0
      QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY requested_at DESC, search_id DESC) = 1),
a AS (SELECT DISTINCT json_extract_string(body, '$.artists.items[0].id') AS artist_id FROM l
      WHERE query_name IN (SELECT name FROM seed_artists WHERE name IS NOT NULL)),
m AS (SELECT country_code, min(market_pos) AS market_pos FROM market_codes
      WHERE regexp_full_match(country_code, '[A-Z]{2}') GROUP BY country_code)
SELECT artist_id, country_code, market_pos,
       'https://api.tracks.example/v1/artists/' || artist_id || '/top-tracks?market=' || country_code AS url
FROM a, m WHERE artist_id IS NOT NULL
