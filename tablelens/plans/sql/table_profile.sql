-- table_profile: reference statement over the stored tables.
WITH j AS (SELECT m.*, r.weighted_average_vote, r.total_votes, r.mean_vote, r.median_vote, r.votes_10, r.votes_9, r.votes_8, r.votes_7, r.votes_6, r.votes_5, r.votes_4, r.votes_3, r.votes_2, r.votes_1, r.males_allages_avg_vote, r.females_allages_avg_vote, r.top_1000_voters_rating, r.us_voters_rating, r.non_us_voters_rating, r.retrieved_at FROM movies m JOIN ratings r ON m.imdb_title_id = r.imdb_title_id),
c AS (UNPIVOT (SELECT count(imdb_title_id) AS imdb_title_id, count(title) AS title, count(original_title) AS original_title, count(year) AS year, count(date_published) AS date_published, count(genre) AS genre, count(duration) AS duration, count(country) AS country, count(language) AS language, count(director) AS director, count(writer) AS writer, count(production_company) AS production_company, count(actors) AS actors, count(description) AS description, count(avg_vote) AS avg_vote, count(votes) AS votes, count(budget) AS budget, count(usa_gross_income) AS usa_gross_income, count(worlwide_gross_income) AS worlwide_gross_income, count(metascore) AS metascore, count(reviews_from_users) AS reviews_from_users, count(reviews_from_critics) AS reviews_from_critics, count(weighted_average_vote) AS weighted_average_vote, count(total_votes) AS total_votes, count(mean_vote) AS mean_vote, count(median_vote) AS median_vote, count(votes_10) AS votes_10, count(votes_9) AS votes_9, count(votes_8) AS votes_8, count(votes_7) AS votes_7, count(votes_6) AS votes_6, count(votes_5) AS votes_5, count(votes_4) AS votes_4, count(votes_3) AS votes_3, count(votes_2) AS votes_2, count(votes_1) AS votes_1, count(males_allages_avg_vote) AS males_allages_avg_vote, count(females_allages_avg_vote) AS females_allages_avg_vote, count(top_1000_voters_rating) AS top_1000_voters_rating, count(us_voters_rating) AS us_voters_rating, count(non_us_voters_rating) AS non_us_voters_rating, count(retrieved_at) AS retrieved_at FROM j) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
t AS (SELECT * FROM (VALUES (1, 'imdb_title_id', 'string'), (2, 'title', 'string'), (3, 'original_title', 'string'), (4, 'year', 'string'), (5, 'date_published', 'string'), (6, 'genre', 'string'), (7, 'duration', 'bigint'), (8, 'country', 'string'), (9, 'language', 'string'), (10, 'director', 'string'), (11, 'writer', 'string'), (12, 'production_company', 'string'), (13, 'actors', 'string'), (14, 'description', 'string'), (15, 'avg_vote', 'double'), (16, 'votes', 'bigint'), (17, 'budget', 'string'), (18, 'usa_gross_income', 'string'), (19, 'worlwide_gross_income', 'string'), (20, 'metascore', 'double'), (21, 'reviews_from_users', 'double'), (22, 'reviews_from_critics', 'double'), (23, 'weighted_average_vote', 'double'), (24, 'total_votes', 'bigint'), (25, 'mean_vote', 'double'), (26, 'median_vote', 'double'), (27, 'votes_10', 'bigint'), (28, 'votes_9', 'bigint'), (29, 'votes_8', 'bigint'), (30, 'votes_7', 'bigint'), (31, 'votes_6', 'bigint'), (32, 'votes_5', 'bigint'), (33, 'votes_4', 'bigint'), (34, 'votes_3', 'bigint'), (35, 'votes_2', 'bigint'), (36, 'votes_1', 'bigint'), (37, 'males_allages_avg_vote', 'double'), (38, 'females_allages_avg_vote', 'double'), (39, 'top_1000_voters_rating', 'double'), (40, 'us_voters_rating', 'double'), (41, 'non_us_voters_rating', 'double'), (42, 'retrieved_at', 'timestamp')) v(position, column_name, data_type))
SELECT t.position, t.column_name, t.data_type, c.non_null FROM t JOIN c USING (column_name)
