-- Markets each artist gained, lost and kept between consecutive charted months.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
m AS (SELECT DISTINCT artist, CAST(date_trunc('month', day) AS DATE) AS month, country_code FROM c),
p AS (SELECT artist, month, lag(month) OVER (PARTITION BY artist ORDER BY month) AS prev_month
      FROM (SELECT DISTINCT artist, month FROM m)),
x AS (
  SELECT p.artist, p.month, p.prev_month,
         (SELECT count(*) FROM m a WHERE a.artist = p.artist AND a.month = p.month
            AND a.country_code NOT IN (SELECT country_code FROM m b WHERE b.artist = p.artist AND b.month = p.prev_month)) AS gained,
         (SELECT count(*) FROM m b WHERE b.artist = p.artist AND b.month = p.prev_month
            AND b.country_code NOT IN (SELECT country_code FROM m a WHERE a.artist = p.artist AND a.month = p.month)) AS lost,
         (SELECT count(*) FROM m a WHERE a.artist = p.artist AND a.month = p.month
            AND a.country_code IN (SELECT country_code FROM m b WHERE b.artist = p.artist AND b.month = p.prev_month)) AS kept
  FROM p WHERE p.prev_month IS NOT NULL
)
SELECT artist, month, prev_month, CAST(gained AS INTEGER) AS gained, CAST(lost AS INTEGER) AS lost,
       CAST(kept AS INTEGER) AS kept, 1 - kept / (gained + lost + kept) AS turnover
FROM x
