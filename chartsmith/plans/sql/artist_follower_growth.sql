-- Follower growth between the first and last known counts.
WITH v AS (SELECT DISTINCT ON (artist_id, updated_at) * FROM catalog_artists WHERE followers IS NOT NULL),
f AS (SELECT artist_id, arg_min(followers, updated_at) AS first_followers,
             arg_max(followers, updated_at) AS last_followers,
             min(updated_at) AS f0, max(updated_at) AS f1 FROM v GROUP BY artist_id)
SELECT artist_id, first_followers, last_followers,
       CASE WHEN first_followers <> 0 THEN CAST(last_followers AS DOUBLE) / first_followers END AS growth,
       CAST(floor((epoch_us(f1) - epoch_us(f0)) / 86400000000) AS INTEGER) AS span_days
FROM f
