-- Total count per category and stored start time.
SELECT category, start_time, SUM(coalesce("count", 0))::BIGINT AS total
FROM traffic_counts WHERE category IS NOT NULL AND start_time IS NOT NULL
GROUP BY category, start_time ORDER BY category, start_time
