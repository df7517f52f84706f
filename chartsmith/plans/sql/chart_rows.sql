-- Chart rows: the latest load of each (alternate_key, day), copies once.
WITH c AS (
  SELECT DISTINCT *, CAST(timestamp_ AS DATE) AS day FROM song_history
  QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, CAST(timestamp_ AS DATE))
)
SELECT * FROM c
