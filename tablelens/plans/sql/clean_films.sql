-- clean_films: reference statement over the cleaned film table.
-- reads: films
SELECT * EXCLUDE (country_before, language_before) FROM films
