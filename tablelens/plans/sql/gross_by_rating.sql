-- gross_by_rating: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT round_vote, TRY_CAST(nullif(regexp_extract(worlwide_gross_income, '^\$ *([0-9]+)$', 1), '') AS DOUBLE) AS x FROM films),
s AS (SELECT round_vote, count(*) AS n_films, count(x) AS n_gross, avg(x) AS mean_gross, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM g GROUP BY round_vote),
w AS (SELECT g.round_vote, min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lo, max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS hi,
             count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
      FROM g JOIN s USING (round_vote) GROUP BY g.round_vote)
SELECT round_vote, n_films, n_gross, mean_gross, q1, median, q3, CASE WHEN n_gross > 0 THEN least(lo, q1) END AS whisker_lo,
       CASE WHEN n_gross > 0 THEN greatest(hi, q3) END AS whisker_hi, n_outliers FROM s JOIN w USING (round_vote)
