-- top_countries_above_quartile: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT first_country, count(*) AS n_films, sum(round(avg_vote * 10)) AS s10, count(avg_vote) AS nv FROM films GROUP BY first_country),
q AS (SELECT quantile_cont(n_films, 0.75) AS min_films FROM g)
SELECT row_number() OVER (ORDER BY s10 / nv DESC, first_country ASC NULLS LAST) AS rank, first_country,
  s10 / (10.0 * nv) AS mean_vote, n_films, q.min_films FROM g, q WHERE n_films >= q.min_films ORDER BY rank LIMIT 15
