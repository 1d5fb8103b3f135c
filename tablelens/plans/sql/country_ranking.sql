-- country_ranking: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT first_country, count(*) AS n_films FROM films GROUP BY first_country)
SELECT row_number() OVER (ORDER BY n_films DESC, first_country ASC NULLS LAST) AS rank, first_country, n_films
FROM g ORDER BY rank LIMIT 50
