-- duration_rating_correlation: reference statement over the cleaned film table.
-- reads: films
, rbd AS (SELECT duration_rounded, sum(round(avg_vote * 10)) / (10.0 * count(avg_vote)) AS mean_vote FROM films GROUP BY 1)
, num AS (SELECT row_number() OVER () AS rid, CAST(duration_rounded AS DOUBLE) AS duration_rounded, CAST(mean_vote AS DOUBLE) AS mean_vote FROM rbd),
long AS (UNPIVOT num ON COLUMNS(* EXCLUDE rid) INTO NAME col VALUE v),
pairs AS (SELECT a.col AS col_x, b.col AS col_y, a.v AS x, b.v AS y FROM long a JOIN long b USING (rid)),
s AS (SELECT col_x, col_y, count(*) AS n, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN CASE WHEN col_x = col_y THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(y, x))) END END AS r FROM pairs GROUP BY col_x, col_y),
grid AS (SELECT a.c AS col_x, b.c AS col_y FROM (VALUES ('duration_rounded'), ('mean_vote')) a(c), (VALUES ('duration_rounded'), ('mean_vote')) b(c))
SELECT grid.col_x, grid.col_y, coalesce(s.n, 0) AS n, s.r FROM grid LEFT JOIN s USING (col_x, col_y)
