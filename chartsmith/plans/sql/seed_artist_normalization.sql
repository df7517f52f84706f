-- Normalised seed names, their first position and a repeat flag.
WITH s AS (
  SELECT *, CASE WHEN n <> '' THEN n END AS norm_name
  FROM (SELECT *, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n
        FROM seed_artists)
),
f AS (SELECT *, CASE WHEN norm_name IS NOT NULL THEN min(artist_pos) OVER (PARTITION BY norm_name) END AS first_pos FROM s)
SELECT artist_pos, name, norm_name, first_pos, coalesce(artist_pos > first_pos, false) AS is_repeat FROM f
