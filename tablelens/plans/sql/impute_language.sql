-- impute_language: reference statement over the cleaned film table.
-- reads: films
SELECT imdb_title_id, country, language_before, language FROM films
