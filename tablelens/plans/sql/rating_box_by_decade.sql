-- rating_box_by_decade: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT decade, count(v) AS n, list_sort(list(v)) AS l FROM (SELECT decade, CAST(round(avg_vote * 10) AS BIGINT) AS v FROM films WHERE decade IS NOT NULL AND avg_vote IS NOT NULL) GROUP BY decade),
qq AS (SELECT decade, n, ((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END))::DECIMAL(38,0) * 0.025 AS q1, ((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END))::DECIMAL(38,0) * 0.025 AS median, ((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END))::DECIMAL(38,0) * 0.025 AS q3 FROM g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM qq),
rows_ AS (SELECT i.decade, (i.v::DECIMAL(38,0) * 0.1) AS x, f.q1, f.q3, f.flo, f.fhi FROM (SELECT decade, CAST(round(avg_vote * 10) AS BIGINT) AS v FROM films WHERE decade IS NOT NULL AND avg_vote IS NOT NULL) i JOIN f ON i.decade IS NOT DISTINCT FROM f.decade),
w AS (SELECT decade, min(CASE WHEN x >= flo THEN x END) AS wlo, max(CASE WHEN x <= fhi THEN x END) AS whi, count(*) FILTER (WHERE x < flo OR x > fhi) AS n_out FROM rows_ GROUP BY decade)
SELECT f.decade, f.n, f.q1::DOUBLE AS q1, f.median::DOUBLE AS median, f.q3::DOUBLE AS q3, least(w.wlo, f.q1)::DOUBLE AS whisker_lo, greatest(w.whi, f.q3)::DOUBLE AS whisker_hi, w.n_out AS n_outliers FROM f JOIN w ON f.decade IS NOT DISTINCT FROM w.decade
