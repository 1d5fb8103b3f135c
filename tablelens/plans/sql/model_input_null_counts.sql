-- model_input_null_counts: reference statement over the cleaned film table.
-- reads: films
UNPIVOT (SELECT count(*) FILTER (WHERE year IS NULL) AS year, count(*) FILTER (WHERE month IS NULL) AS month, count(*) FILTER (WHERE duration IS NULL) AS duration, count(*) FILTER (WHERE director IS NULL) AS director, count(*) FILTER (WHERE production_company IS NULL) AS production_company, count(*) FILTER (WHERE avg_vote IS NULL) AS avg_vote FROM films) ON COLUMNS(*) INTO NAME column_name VALUE n_null
