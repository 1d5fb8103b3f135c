-- film_correlations: reference statement over the cleaned film table.
-- reads: films
, num AS (SELECT row_number() OVER () AS rid, CAST(year AS DOUBLE) AS year, CAST(duration AS DOUBLE) AS duration, CAST(avg_vote AS DOUBLE) AS avg_vote, CAST(votes AS DOUBLE) AS votes, CAST(metascore AS DOUBLE) AS metascore, CAST(reviews_from_users AS DOUBLE) AS reviews_from_users, CAST(reviews_from_critics AS DOUBLE) AS reviews_from_critics, CAST(weighted_average_vote AS DOUBLE) AS weighted_average_vote, CAST(total_votes AS DOUBLE) AS total_votes, CAST(mean_vote AS DOUBLE) AS mean_vote, CAST(median_vote AS DOUBLE) AS median_vote, CAST(votes_10 AS DOUBLE) AS votes_10, CAST(votes_9 AS DOUBLE) AS votes_9, CAST(votes_8 AS DOUBLE) AS votes_8, CAST(votes_7 AS DOUBLE) AS votes_7, CAST(votes_6 AS DOUBLE) AS votes_6, CAST(votes_5 AS DOUBLE) AS votes_5, CAST(votes_4 AS DOUBLE) AS votes_4, CAST(votes_3 AS DOUBLE) AS votes_3, CAST(votes_2 AS DOUBLE) AS votes_2, CAST(votes_1 AS DOUBLE) AS votes_1, CAST(males_allages_avg_vote AS DOUBLE) AS males_allages_avg_vote, CAST(females_allages_avg_vote AS DOUBLE) AS females_allages_avg_vote, CAST(top_1000_voters_rating AS DOUBLE) AS top_1000_voters_rating, CAST(us_voters_rating AS DOUBLE) AS us_voters_rating, CAST(non_us_voters_rating AS DOUBLE) AS non_us_voters_rating, CAST(n_country AS DOUBLE) AS n_country, CAST(n_language AS DOUBLE) AS n_language, CAST(n_genre AS DOUBLE) AS n_genre, CAST(decade AS DOUBLE) AS decade, CAST(round_vote AS DOUBLE) AS round_vote, CAST(month AS DOUBLE) AS month, CAST(duration_rounded AS DOUBLE) AS duration_rounded FROM films),
long AS (UNPIVOT num ON COLUMNS(* EXCLUDE rid) INTO NAME col VALUE v),
pairs AS (SELECT a.col AS col_x, b.col AS col_y, a.v AS x, b.v AS y FROM long a JOIN long b USING (rid)),
s AS (SELECT col_x, col_y, count(*) AS n, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN CASE WHEN col_x = col_y THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(y, x))) END END AS r FROM pairs GROUP BY col_x, col_y),
grid AS (SELECT a.c AS col_x, b.c AS col_y FROM (VALUES ('year'), ('duration'), ('avg_vote'), ('votes'), ('metascore'), ('reviews_from_users'), ('reviews_from_critics'), ('weighted_average_vote'), ('total_votes'), ('mean_vote'), ('median_vote'), ('votes_10'), ('votes_9'), ('votes_8'), ('votes_7'), ('votes_6'), ('votes_5'), ('votes_4'), ('votes_3'), ('votes_2'), ('votes_1'), ('males_allages_avg_vote'), ('females_allages_avg_vote'), ('top_1000_voters_rating'), ('us_voters_rating'), ('non_us_voters_rating'), ('n_country'), ('n_language'), ('n_genre'), ('decade'), ('round_vote'), ('month'), ('duration_rounded')) a(c), (VALUES ('year'), ('duration'), ('avg_vote'), ('votes'), ('metascore'), ('reviews_from_users'), ('reviews_from_critics'), ('weighted_average_vote'), ('total_votes'), ('mean_vote'), ('median_vote'), ('votes_10'), ('votes_9'), ('votes_8'), ('votes_7'), ('votes_6'), ('votes_5'), ('votes_4'), ('votes_3'), ('votes_2'), ('votes_1'), ('males_allages_avg_vote'), ('females_allages_avg_vote'), ('top_1000_voters_rating'), ('us_voters_rating'), ('non_us_voters_rating'), ('n_country'), ('n_language'), ('n_genre'), ('decade'), ('round_vote'), ('month'), ('duration_rounded')) b(c))
SELECT grid.col_x, grid.col_y, coalesce(s.n, 0) AS n, s.r FROM grid LEFT JOIN s USING (col_x, col_y)
