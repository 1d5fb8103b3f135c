-- duration_summary: reference statement over the cleaned film table.
-- reads: films
, g AS (SELECT count(v) AS n, sum(v) AS s, sum(v * v) AS s2, min(v) AS lo, max(v) AS hi, list_sort(list(v)) AS l FROM (SELECT CAST(duration AS BIGINT) AS v FROM films WHERE duration IS NOT NULL) )
SELECT n, s / (1 * n)::DOUBLE AS mean, CASE WHEN n >= 2 THEN sqrt((n * s2 - s * s)::DOUBLE / (n * (n - 1))::DOUBLE) / 1 END AS std, lo / 1::DOUBLE AS min, (4 * l[((n - 1) * 1) // 4 + 1] + CASE WHEN ((n - 1) * 1) % 4 > 0 THEN (((n - 1) * 1) % 4) * (l[((n - 1) * 1) // 4 + 2] - l[((n - 1) * 1) // 4 + 1]) ELSE 0 END) / (4.0 * 1) AS q25, (4 * l[((n - 1) * 2) // 4 + 1] + CASE WHEN ((n - 1) * 2) % 4 > 0 THEN (((n - 1) * 2) % 4) * (l[((n - 1) * 2) // 4 + 2] - l[((n - 1) * 2) // 4 + 1]) ELSE 0 END) / (4.0 * 1) AS median, (4 * l[((n - 1) * 3) // 4 + 1] + CASE WHEN ((n - 1) * 3) % 4 > 0 THEN (((n - 1) * 3) % 4) * (l[((n - 1) * 3) // 4 + 2] - l[((n - 1) * 3) // 4 + 1]) ELSE 0 END) / (4.0 * 1) AS q75, hi / 1::DOUBLE AS max FROM g
