-- Each artist's share of a market's chart rows per day.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
)
SELECT country_code, day, artist, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code, day) AS share
FROM c GROUP BY country_code, day, artist
