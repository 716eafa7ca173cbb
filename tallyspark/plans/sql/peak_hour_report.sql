-- Busiest hour of each direction and date, starting at any quarter hour; quarters without rows count 0.
WITH quarters AS (
  SELECT coalesce(nullif(direction, ''), 'unknown') AS direction, start_time::DATE AS date,
         (date_part('hour', start_time) * 4 + date_part('minute', start_time) // 15)::INT AS quarter,
         sum(coalesce("count", 0))::BIGINT AS n
  FROM traffic_counts WHERE start_time IS NOT NULL GROUP BY ALL
), days AS (SELECT direction, date, sum(n)::BIGINT AS total FROM quarters GROUP BY ALL
), hours AS (
  SELECT d.direction, d.date, d.total, h.first, coalesce(sum(q.n), 0)::BIGINT AS peak_count,
         CASE WHEN count(q.n) = 4 THEN max(q.n) ELSE greatest(coalesce(max(q.n), 0), 0) END AS largest
  FROM days d CROSS JOIN range(93) h(first)
  LEFT JOIN quarters q ON q.direction = d.direction AND q.date = d.date AND q.quarter BETWEEN h.first AND h.first + 3
  GROUP BY ALL
)
SELECT direction, date, total, date::TIMESTAMP + first * INTERVAL 15 MINUTE AS peak_start, peak_count,
       CASE WHEN largest > 0 THEN peak_count / (4.0 * largest) END::DOUBLE AS peak_hour_factor
FROM hours QUALIFY row_number() OVER (PARTITION BY direction, date ORDER BY peak_count DESC, first) = 1
