-- Daily overlap of market track sets.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
s AS (SELECT DISTINCT day, country_code, id_song FROM c),
n AS (SELECT day, country_code, count(*) AS n FROM s GROUP BY ALL),
sh AS (SELECT a.day, a.country_code AS market_a, b.country_code AS market_b, count(*) AS shared
       FROM s a JOIN s b ON a.day = b.day AND a.id_song = b.id_song AND a.country_code < b.country_code
       GROUP BY ALL)
SELECT na.day, na.country_code AS market_a, nb.country_code AS market_b,
       CAST(coalesce(sh.shared, 0) AS INTEGER) AS shared,
       coalesce(sh.shared, 0) / (na.n + nb.n - coalesce(sh.shared, 0)) AS jaccard
FROM n na JOIN n nb ON na.day = nb.day AND na.country_code < nb.country_code
LEFT JOIN sh ON sh.day = na.day AND sh.market_a = na.country_code AND sh.market_b = nb.country_code
