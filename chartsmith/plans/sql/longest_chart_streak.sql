-- Longest run of consecutive chart days per alternate_key, earliest on ties.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
g AS (SELECT alternate_key, day,
             day - CAST(row_number() OVER (PARTITION BY alternate_key ORDER BY day) AS INTEGER) AS grp FROM c),
r AS (SELECT alternate_key, min(day) AS s, count(*) AS len FROM g GROUP BY alternate_key, grp)
SELECT alternate_key, CAST(max(len) AS INTEGER) AS longest, arg_max(s, len * 100000 - (s - DATE '1970-01-01')) AS streak_start,
       CAST(sum(len) AS INTEGER) AS total_days
FROM r GROUP BY alternate_key
