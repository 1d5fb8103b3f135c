-- decade_rating_outliers: reference statement over the cleaned film table.
-- reads: films
, i AS (SELECT imdb_title_id, decade, avg_vote, CAST(round(avg_vote * 10) AS BIGINT) AS v FROM films WHERE decade IS NOT NULL AND avg_vote IS NOT NULL),
g AS (SELECT decade, count(v) AS n, list_sort(list(v)) AS l FROM i GROUP BY decade),
q AS (SELECT decade, ((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END))::DECIMAL(38,0) * 0.025 AS q1, ((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END))::DECIMAL(38,0) * 0.025 AS q3 FROM g),
f AS (SELECT decade, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT i.imdb_title_id, i.decade, i.avg_vote, f.flo::DOUBLE AS fence_lo, f.fhi::DOUBLE AS fence_hi
FROM i JOIN f USING (decade) WHERE i.v::DECIMAL(38,0) * 0.1 < f.flo OR i.v::DECIMAL(38,0) * 0.1 > f.fhi
