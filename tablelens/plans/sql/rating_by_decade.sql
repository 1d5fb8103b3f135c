-- rating_by_decade: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT decade, count(v) AS n, sum(v) AS s, sum(v * v) AS s2, min(v) AS lo, max(v) AS hi, list_sort(list(v)) AS l FROM (SELECT decade, CAST(round(avg_vote * 10) AS BIGINT) AS v FROM films WHERE decade IS NOT NULL AND avg_vote IS NOT NULL) GROUP BY decade)
SELECT decade, n, ((s * 100) // (10 * n) + CASE WHEN 2 * ((s * 100) % (10 * n)) > (10 * n) OR (2 * ((s * 100) % (10 * n)) = (10 * n) AND ((s * 100) // (10 * n)) % 2 = 1) THEN 1 ELSE 0 END) / 100::DOUBLE AS mean, CASE WHEN n >= 2 THEN round_even(sqrt((n * s2 - s * s)::DOUBLE / (n * (n - 1))::DOUBLE) / 10, 2) END AS std, ((lo * 100) // (10) + CASE WHEN 2 * ((lo * 100) % (10)) > (10) OR (2 * ((lo * 100) % (10)) = (10) AND ((lo * 100) // (10)) % 2 = 1) THEN 1 ELSE 0 END) / 100::DOUBLE AS min, (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 100) // (4 * 10) + CASE WHEN 2 * (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 100) % (4 * 10)) > (4 * 10) OR (2 * (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 100) % (4 * 10)) = (4 * 10) AND (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 100) // (4 * 10)) % 2 = 1) THEN 1 ELSE 0 END) / 100::DOUBLE AS q25, (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 100) // (4 * 10) + CASE WHEN 2 * (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 100) % (4 * 10)) > (4 * 10) OR (2 * (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 100) % (4 * 10)) = (4 * 10) AND (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 100) // (4 * 10)) % 2 = 1) THEN 1 ELSE 0 END) / 100::DOUBLE AS median, (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 100) // (4 * 10) + CASE WHEN 2 * (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 100) % (4 * 10)) > (4 * 10) OR (2 * (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 100) % (4 * 10)) = (4 * 10) AND (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 100) // (4 * 10)) % 2 = 1) THEN 1 ELSE 0 END) / 100::DOUBLE AS q75, ((hi * 100) // (10) + CASE WHEN 2 * ((hi * 100) % (10)) > (10) OR (2 * ((hi * 100) % (10)) = (10) AND ((hi * 100) // (10)) % 2 = 1) THEN 1 ELSE 0 END) / 100::DOUBLE AS max FROM g
