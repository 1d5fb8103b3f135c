-- rating_by_duration: reference statement over the cleaned film table.
-- reads: films
SELECT duration_rounded, sum(round(avg_vote * 10)) / (10.0 * count(avg_vote)) AS mean_vote,
  count(*) AS n_films FROM films GROUP BY 1
