-- Genres added and dropped by each catalog version against the artist's previous version.
WITH v AS (SELECT DISTINCT ON (artist_id, updated_at) artist_id, updated_at,
                  list_distinct(coalesce(genres, [])) AS g FROM catalog_artists),
p AS (SELECT *, lag(g) OVER (PARTITION BY artist_id ORDER BY updated_at) AS prev FROM v)
SELECT artist_id, updated_at,
       list_sort(list_filter(g, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(g, x))) AS dropped,
       CAST(len(list_filter(g, lambda x: NOT list_contains(prev, x))) AS INTEGER) AS n_added,
       CAST(len(list_filter(prev, lambda x: NOT list_contains(g, x))) AS INTEGER) AS n_dropped
FROM p WHERE prev IS NOT NULL
