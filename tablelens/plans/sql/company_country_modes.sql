-- company_country_modes: reference statement over the cleaned film table.
-- reads: films
, cc AS (SELECT production_company, country_before AS country, count(*) AS n FROM films GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY production_company) AS n_rows, max(n) OVER (PARTITION BY production_company) AS top FROM cc)
SELECT production_company, any_value(n_rows) AS n_rows, any_value(top) AS top_count,
  list(country ORDER BY coalesce(country, 'nan'), country IS NOT NULL) AS modes FROM r WHERE n = top GROUP BY production_company
