-- list_features: reference statement over the cleaned film table.
-- reads: films
SELECT imdb_title_id, n_country, first_country, n_language, first_language, n_genre, first_genre FROM films
