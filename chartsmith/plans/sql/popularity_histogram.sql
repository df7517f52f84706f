-- Popularity buckets per market.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
b AS (SELECT country_code, CAST(least(popularity // 10, 9) AS INTEGER) AS bucket FROM c)
SELECT country_code, bucket, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM b GROUP BY country_code, bucket
