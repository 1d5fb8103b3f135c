-- country_summary: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT first_country, count(*) AS c FROM films WHERE first_country IS NOT NULL GROUP BY 1)
SELECT coalesce(sum(c), 0) AS n, count(*) AS n_unique,
  (SELECT first_country FROM g ORDER BY c DESC, first_country LIMIT 1) AS top, max(c) AS freq FROM g
