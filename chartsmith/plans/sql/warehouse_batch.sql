-- History rows loaded on 2023-12-31, the batch of a warehouse append.
SELECT * FROM song_history WHERE CAST(timestamp_ AS DATE) = DATE '2023-12-31'
