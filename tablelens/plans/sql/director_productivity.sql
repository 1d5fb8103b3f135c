-- director_productivity: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT director, count(*) AS n_films FROM films GROUP BY 1)
SELECT n_films, count(*) AS n_directors FROM g GROUP BY 1
