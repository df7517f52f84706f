-- Weekly chart turnover per market against the market's previous charted week.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
),
w AS (SELECT DISTINCT country_code, CAST(date_trunc('week', day) AS DATE) AS week, id_song FROM c),
p AS (SELECT country_code, week, lag(week) OVER (PARTITION BY country_code ORDER BY week) AS prev_week
      FROM (SELECT DISTINCT country_code, week FROM w)),
x AS (
  SELECT p.country_code, p.week, p.prev_week,
         (SELECT count(*) FROM w a WHERE a.country_code = p.country_code AND a.week = p.week
            AND a.id_song NOT IN (SELECT id_song FROM w b WHERE b.country_code = p.country_code AND b.week = p.prev_week)) AS entered,
         (SELECT count(*) FROM w b WHERE b.country_code = p.country_code AND b.week = p.prev_week
            AND b.id_song NOT IN (SELECT id_song FROM w a WHERE a.country_code = p.country_code AND a.week = p.week)) AS exited,
         (SELECT count(*) FROM w a WHERE a.country_code = p.country_code AND a.week = p.week
            AND a.id_song IN (SELECT id_song FROM w b WHERE b.country_code = p.country_code AND b.week = p.prev_week)) AS stayed
  FROM p WHERE p.prev_week IS NOT NULL
)
SELECT country_code, week, prev_week, CAST(entered AS INTEGER) AS entered, CAST(exited AS INTEGER) AS exited,
       CAST(stayed AS INTEGER) AS stayed, 1 - stayed / (entered + exited + stayed) AS turnover
FROM x
