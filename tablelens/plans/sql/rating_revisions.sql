-- rating_revisions: reference statement over the stored tables.
WITH s AS (SELECT imdb_title_id, retrieved_at, any_value(weighted_average_vote) AS w, any_value(total_votes) AS v
  FROM ratings GROUP BY 1, 2),
t AS (SELECT imdb_title_id, count(*) AS n_scrapes, min(retrieved_at) AS first_retrieved_at, max(retrieved_at) AS last_retrieved_at,
  arg_min(w, retrieved_at) AS fw, arg_max(w, retrieved_at) AS lw, arg_min(v, retrieved_at) AS fv, arg_max(v, retrieved_at) AS lv
  FROM s GROUP BY 1)
SELECT imdb_title_id, n_scrapes, first_retrieved_at, last_retrieved_at, fw AS first_weighted_vote, lw AS last_weighted_vote,
  (lw::DECIMAL(18,1) - fw::DECIMAL(18,1))::DOUBLE AS weighted_vote_change, lv - fv AS total_votes_change
FROM t WHERE n_scrapes > 1
