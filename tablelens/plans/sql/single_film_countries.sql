-- single_film_countries: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT first_country, count(*) AS c FROM films GROUP BY 1)
SELECT count(*) FILTER (WHERE c = 1) AS n_countries FROM g
