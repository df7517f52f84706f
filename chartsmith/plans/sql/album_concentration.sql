-- Share of each artist's daily market chart that comes from its biggest album.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
a AS (SELECT artist, country_code, day, album, count(*) AS n FROM c GROUP BY ALL)
SELECT artist, country_code, day, CAST(sum(n) AS INTEGER) AS tracks, CAST(count(*) AS INTEGER) AS albums,
       max(n) / sum(n) AS top_share
FROM a GROUP BY artist, country_code, day
