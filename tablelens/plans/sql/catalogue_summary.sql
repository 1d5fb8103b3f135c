-- catalogue_summary: reference statement over the stored tables.
WITH j AS (SELECT m.*, r.weighted_average_vote, r.total_votes, r.mean_vote, r.median_vote, r.votes_10, r.votes_9, r.votes_8, r.votes_7, r.votes_6, r.votes_5, r.votes_4, r.votes_3, r.votes_2, r.votes_1, r.males_allages_avg_vote, r.females_allages_avg_vote, r.top_1000_voters_rating, r.us_voters_rating, r.non_us_voters_rating, r.retrieved_at FROM movies m JOIN ratings r ON m.imdb_title_id = r.imdb_title_id),
long AS (UNPIVOT (SELECT CAST(round(duration * 10) AS BIGINT) AS duration, CAST(round(avg_vote * 10) AS BIGINT) AS avg_vote, CAST(round(votes * 10) AS BIGINT) AS votes, CAST(round(metascore * 10) AS BIGINT) AS metascore, CAST(round(reviews_from_users * 10) AS BIGINT) AS reviews_from_users, CAST(round(reviews_from_critics * 10) AS BIGINT) AS reviews_from_critics, CAST(round(weighted_average_vote * 10) AS BIGINT) AS weighted_average_vote, CAST(round(total_votes * 10) AS BIGINT) AS total_votes, CAST(round(mean_vote * 10) AS BIGINT) AS mean_vote, CAST(round(median_vote * 10) AS BIGINT) AS median_vote, CAST(round(votes_10 * 10) AS BIGINT) AS votes_10, CAST(round(votes_9 * 10) AS BIGINT) AS votes_9, CAST(round(votes_8 * 10) AS BIGINT) AS votes_8, CAST(round(votes_7 * 10) AS BIGINT) AS votes_7, CAST(round(votes_6 * 10) AS BIGINT) AS votes_6, CAST(round(votes_5 * 10) AS BIGINT) AS votes_5, CAST(round(votes_4 * 10) AS BIGINT) AS votes_4, CAST(round(votes_3 * 10) AS BIGINT) AS votes_3, CAST(round(votes_2 * 10) AS BIGINT) AS votes_2, CAST(round(votes_1 * 10) AS BIGINT) AS votes_1, CAST(round(males_allages_avg_vote * 10) AS BIGINT) AS males_allages_avg_vote, CAST(round(females_allages_avg_vote * 10) AS BIGINT) AS females_allages_avg_vote, CAST(round(top_1000_voters_rating * 10) AS BIGINT) AS top_1000_voters_rating, CAST(round(us_voters_rating * 10) AS BIGINT) AS us_voters_rating, CAST(round(non_us_voters_rating * 10) AS BIGINT) AS non_us_voters_rating FROM j) ON COLUMNS(*) INTO NAME column_name VALUE v),
g AS (SELECT column_name, count(v) AS n, sum(v) AS s, sum(v * v) AS s2, min(v) AS lo, max(v) AS hi, list_sort(list(v)) AS l FROM long GROUP BY 1),
names AS (SELECT * FROM (VALUES ('duration'), ('avg_vote'), ('votes'), ('metascore'), ('reviews_from_users'), ('reviews_from_critics'), ('weighted_average_vote'), ('total_votes'), ('mean_vote'), ('median_vote'), ('votes_10'), ('votes_9'), ('votes_8'), ('votes_7'), ('votes_6'), ('votes_5'), ('votes_4'), ('votes_3'), ('votes_2'), ('votes_1'), ('males_allages_avg_vote'), ('females_allages_avg_vote'), ('top_1000_voters_rating'), ('us_voters_rating'), ('non_us_voters_rating')) v(column_name))
SELECT names.column_name, coalesce(g.n, 0) AS n, ((s * 10) // (10 * n) + CASE WHEN 2 * ((s * 10) % (10 * n)) > (10 * n) OR (2 * ((s * 10) % (10 * n)) = (10 * n) AND ((s * 10) // (10 * n)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS mean, CASE WHEN n >= 2 THEN round_even(sqrt((n * s2 - s * s)::DOUBLE / (n * (n - 1))::DOUBLE) / 10, 1) END AS std, ((lo * 10) // (10) + CASE WHEN 2 * ((lo * 10) % (10)) > (10) OR (2 * ((lo * 10) % (10)) = (10) AND ((lo * 10) // (10)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS min, (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) // (4 * 10) + CASE WHEN 2 * (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) % (4 * 10)) > (4 * 10) OR (2 * (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) % (4 * 10)) = (4 * 10) AND (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) // (4 * 10)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS q25, (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) // (4 * 10) + CASE WHEN 2 * (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) % (4 * 10)) > (4 * 10) OR (2 * (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) % (4 * 10)) = (4 * 10) AND (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) // (4 * 10)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS median, (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) // (4 * 10) + CASE WHEN 2 * (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) % (4 * 10)) > (4 * 10) OR (2 * (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) % (4 * 10)) = (4 * 10) AND (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) // (4 * 10)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS q75, ((hi * 10) // (10) + CASE WHEN 2 * ((hi * 10) % (10)) > (10) OR (2 * ((hi * 10) % (10)) = (10) AND ((hi * 10) // (10)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS max
FROM names LEFT JOIN g USING (column_name)
