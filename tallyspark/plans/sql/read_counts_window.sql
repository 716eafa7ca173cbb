-- Stored car rows from 2025-03-10 00:00 to 2025-03-16 23:45 inclusive.
SELECT * FROM traffic_counts
WHERE category = 'car' AND start_time >= TIMESTAMP '2025-03-10 00:00:00'
  AND start_time <= TIMESTAMP '2025-03-16 23:45:00'
