-- Every catalog artist version with its validity interval.
WITH v AS (SELECT DISTINCT ON (artist_id, updated_at) * FROM catalog_artists)
SELECT artist_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current, name, followers, popularity,
       coalesce(name <> lag(name) OVER w, false) AS name_changed
FROM v WINDOW w AS (PARTITION BY artist_id ORDER BY updated_at)
