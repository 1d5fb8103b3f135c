-- impute_country: reference statement over the cleaned film table.
-- reads: films
SELECT imdb_title_id, production_company, country_before, country FROM films
