-- Stored rows with weekday (Monday 0), hour, date and a cleaned direction.
SELECT id, CASE WHEN direction IS NULL OR direction = '' THEN 'unknown' ELSE direction END AS direction,
       category, start_time, end_time, "interval", device_id, "count",
       (isodow(start_time) - 1)::INT AS weekday, hour(start_time)::INT AS hour, start_time::DATE AS date
FROM traffic_counts
