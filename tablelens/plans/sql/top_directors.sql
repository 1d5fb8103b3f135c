-- top_directors: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT director, count(*) AS n_films, sum(round(avg_vote * 10)) AS s10, count(avg_vote) AS nv FROM films GROUP BY director)
SELECT row_number() OVER (ORDER BY s10 / nv DESC, director) AS rank, director, s10 / (10.0 * nv) AS mean_vote,
  n_films FROM g ORDER BY rank LIMIT 20
