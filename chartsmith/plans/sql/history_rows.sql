-- Every stored history row, repeats kept.
SELECT * FROM song_history
