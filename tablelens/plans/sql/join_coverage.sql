-- join_coverage: reference statement over the stored tables.
WITH l AS (SELECT imdb_title_id, count(*) AS c FROM movies GROUP BY 1),
r AS (SELECT imdb_title_id, count(*) AS c FROM ratings GROUP BY 1),
b AS (SELECT l.c AS lc, r.c AS rc FROM l FULL OUTER JOIN r ON l.imdb_title_id = r.imdb_title_id)
SELECT * FROM (VALUES
 ('movie_rows', (SELECT count(*) FROM movies)), ('rating_rows', (SELECT count(*) FROM ratings)),
 ('joined_rows', (SELECT coalesce(sum(lc * rc), 0) FROM b)),
 ('movie_rows_unmatched', (SELECT coalesce(sum(lc), 0) FROM b WHERE rc IS NULL)),
 ('rating_rows_unmatched', (SELECT coalesce(sum(rc), 0) FROM b WHERE lc IS NULL)),
 ('movie_ids_repeated', (SELECT count(*) FROM l WHERE c > 1)),
 ('rating_ids_repeated', (SELECT count(*) FROM r WHERE c > 1))) t(measure, n)
