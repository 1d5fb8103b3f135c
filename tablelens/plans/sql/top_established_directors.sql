-- top_established_directors: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT director, count(*) AS n_films, sum(round(avg_vote * 10)) AS s10, count(avg_vote) AS nv FROM films GROUP BY director)
SELECT row_number() OVER (ORDER BY s10 / nv DESC, director) AS rank, director,
  ((CAST(s10 AS BIGINT)) // (nv) + CASE WHEN 2 * ((CAST(s10 AS BIGINT)) % (nv)) > (nv) OR (2 * ((CAST(s10 AS BIGINT)) % (nv)) = (nv) AND ((CAST(s10 AS BIGINT)) // (nv)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS mean_vote, nv AS n_votes FROM g WHERE nv >= 5 ORDER BY rank LIMIT 20
