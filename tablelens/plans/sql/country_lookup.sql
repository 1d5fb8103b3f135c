-- country_lookup: reference statement over the cleaned film table.
-- reads: films
SELECT first_country, count(*) AS n_films FROM films WHERE first_country = 'Brazil' GROUP BY 1
