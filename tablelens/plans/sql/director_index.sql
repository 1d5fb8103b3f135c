-- director_index: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT director, count(*) AS n_films FROM films GROUP BY 1)
SELECT director, n_films, row_number() OVER (ORDER BY n_films DESC, director) - 1 AS idx FROM g
