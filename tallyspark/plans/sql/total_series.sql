-- Total count per stored start time, no gap filling.
SELECT start_time, coalesce(SUM(coalesce("count", 0)), 0)::BIGINT AS total
FROM traffic_counts WHERE start_time IS NOT NULL GROUP BY start_time ORDER BY start_time
