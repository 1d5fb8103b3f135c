-- catalogue_null_counts: reference statement over the stored tables.
UNPIVOT (SELECT count(*) FILTER (WHERE imdb_title_id IS NULL) AS imdb_title_id, count(*) FILTER (WHERE title IS NULL) AS title, count(*) FILTER (WHERE original_title IS NULL) AS original_title, count(*) FILTER (WHERE year IS NULL) AS year, count(*) FILTER (WHERE date_published IS NULL) AS date_published, count(*) FILTER (WHERE genre IS NULL) AS genre, count(*) FILTER (WHERE duration IS NULL) AS duration, count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE language IS NULL) AS language, count(*) FILTER (WHERE director IS NULL) AS director, count(*) FILTER (WHERE writer IS NULL) AS writer, count(*) FILTER (WHERE production_company IS NULL) AS production_company, count(*) FILTER (WHERE actors IS NULL) AS actors, count(*) FILTER (WHERE description IS NULL) AS description, count(*) FILTER (WHERE avg_vote IS NULL) AS avg_vote, count(*) FILTER (WHERE votes IS NULL) AS votes, count(*) FILTER (WHERE budget IS NULL) AS budget, count(*) FILTER (WHERE usa_gross_income IS NULL) AS usa_gross_income, count(*) FILTER (WHERE worlwide_gross_income IS NULL) AS worlwide_gross_income, count(*) FILTER (WHERE metascore IS NULL) AS metascore, count(*) FILTER (WHERE reviews_from_users IS NULL) AS reviews_from_users, count(*) FILTER (WHERE reviews_from_critics IS NULL) AS reviews_from_critics FROM movies) ON COLUMNS(*) INTO NAME column_name VALUE n_null
