-- Current record of each catalog artist with its number of versions.
WITH v AS (SELECT DISTINCT ON (artist_id, updated_at) * FROM catalog_artists),
n AS (SELECT artist_id, CAST(count(*) AS INTEGER) AS n_versions FROM v GROUP BY artist_id)
SELECT artist_id, name, genres, followers, popularity, updated_at, n_versions
FROM v JOIN n USING (artist_id)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC) = 1
