-- The i-th seed artist paired with the i-th market code.
WITH a AS (SELECT row_number() OVER (ORDER BY artist_pos) AS idx, artist_pos, name FROM seed_artists),
b AS (SELECT row_number() OVER (ORDER BY market_pos) AS idx, country_code FROM market_codes)
SELECT idx, artist_pos, name, country_code FROM a JOIN b USING (idx)
