-- apply_title_fixes: reference statement over the stored tables.
SELECT m.* REPLACE (coalesce(f.date_published, m.date_published) AS date_published, coalesce(f.year, m.year) AS year)
FROM movies m LEFT JOIN title_fixes f ON m.imdb_title_id = f.imdb_title_id
