-- late_rating_rows: reference statement over the order of arrival.
SELECT arrival_no, imdb_title_id, retrieved_at, latest_before, (epoch_us(latest_before) - epoch_us(retrieved_at)) / 1e6 AS late_seconds
FROM (SELECT *, max(retrieved_at) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM rating_arrivals)
WHERE latest_before > retrieved_at
