-- company_country_mode: reference statement over the cleaned film table.
-- reads: films
, cc AS (SELECT production_company, country_before AS country, count(*) AS n FROM films GROUP BY ALL),
voted AS (SELECT production_company, country AS mode, n AS mode_count FROM (SELECT *, row_number() OVER (
  PARTITION BY production_company ORDER BY n DESC, coalesce(country, 'nan'), country IS NOT NULL) AS rk FROM cc) WHERE rk = 1),
known AS (SELECT production_company, country AS mode_known, n AS known_count FROM (SELECT *, row_number() OVER (
  PARTITION BY production_company ORDER BY n DESC, country) AS rk FROM cc WHERE country IS NOT NULL) WHERE rk = 1)
SELECT v.production_company, v.mode, v.mode_count, k.mode_known, coalesce(k.known_count, 0) AS known_count
FROM voted v LEFT JOIN known k ON v.production_company IS NOT DISTINCT FROM k.production_company
