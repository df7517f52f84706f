-- Same normalised artist and title under several track ids.
WITH n AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(artist, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS artist_norm,
         lower(regexp_replace(regexp_replace(song_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS title_norm,
         id_song
  FROM song_history
)
SELECT artist_norm, title_norm, CAST(count(*) AS INTEGER) AS n_ids, list_sort(list(id_song)) AS ids
FROM n GROUP BY artist_norm, title_norm HAVING count(*) > 1
