-- latest_ratings: reference statement over the stored tables.
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY imdb_title_id ORDER BY retrieved_at DESC) AS rk FROM ratings)
WHERE rk = 1
