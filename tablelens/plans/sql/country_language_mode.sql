-- country_language_mode: reference statement over the cleaned film table.
-- reads: films
, lc AS (SELECT country, language_before AS language, count(*) AS n FROM films GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY country) AS n_rows, row_number() OVER (PARTITION BY country
  ORDER BY n DESC, coalesce(language, 'nan'), language IS NOT NULL) AS rk FROM lc)
SELECT country, n_rows, language AS mode, n AS mode_count FROM ranked WHERE rk = 1
