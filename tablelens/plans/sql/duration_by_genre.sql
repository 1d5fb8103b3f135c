-- duration_by_genre: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT first_genre, count(v) AS n, sum(v) AS s, sum(v * v) AS s2, min(v) AS lo, max(v) AS hi, list_sort(list(v)) AS l FROM (SELECT first_genre, CAST(duration AS BIGINT) AS v FROM films WHERE duration IS NOT NULL) GROUP BY first_genre)
SELECT first_genre, n, ((s * 10) // (1 * n) + CASE WHEN 2 * ((s * 10) % (1 * n)) > (1 * n) OR (2 * ((s * 10) % (1 * n)) = (1 * n) AND ((s * 10) // (1 * n)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS mean, CASE WHEN n >= 2 THEN round_even(sqrt((n * s2 - s * s)::DOUBLE / (n * (n - 1))::DOUBLE) / 1, 1) END AS std, ((lo * 10) // (1) + CASE WHEN 2 * ((lo * 10) % (1)) > (1) OR (2 * ((lo * 10) % (1)) = (1) AND ((lo * 10) // (1)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS min, (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) // (4 * 1) + CASE WHEN 2 * (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) % (4 * 1)) > (4 * 1) OR (2 * (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) % (4 * 1)) = (4 * 1) AND (((4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) * 10) // (4 * 1)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS q25, (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) // (4 * 1) + CASE WHEN 2 * (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) % (4 * 1)) > (4 * 1) OR (2 * (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) % (4 * 1)) = (4 * 1) AND (((4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) * 10) // (4 * 1)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS median, (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) // (4 * 1) + CASE WHEN 2 * (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) % (4 * 1)) > (4 * 1) OR (2 * (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) % (4 * 1)) = (4 * 1) AND (((4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) * 10) // (4 * 1)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS q75, ((hi * 10) // (1) + CASE WHEN 2 * ((hi * 10) % (1)) > (1) OR (2 * ((hi * 10) % (1)) = (1) AND ((hi * 10) // (1)) % 2 = 1) THEN 1 ELSE 0 END) / 10::DOUBLE AS max FROM g
