-- Stored counts with one row, the first, of each set of rows that differ only in their id.
SELECT min(id) AS id, direction, category, start_time, end_time, "interval", device_id, "count"
FROM traffic_counts
GROUP BY direction, category, start_time, end_time, "interval", device_id, "count"
