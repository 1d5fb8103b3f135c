-- top_films_by_decade: reference statement over the cleaned film table.
-- reads: films
SELECT decade, rank, imdb_title_id, title, avg_vote, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY avg_vote DESC, votes DESC, imdb_title_id) AS rank
  FROM (SELECT DISTINCT decade, imdb_title_id, title, avg_vote, votes FROM films WHERE decade IS NOT NULL))
WHERE rank <= 20
