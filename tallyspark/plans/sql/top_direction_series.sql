-- Total per start time of the five busiest directions, with a display label.
WITH top AS (
  SELECT direction FROM (SELECT direction, SUM(coalesce("count", 0)) AS total FROM traffic_counts
                         WHERE direction IS NOT NULL GROUP BY direction) t
  ORDER BY total DESC, direction COLLATE "binary" LIMIT 5)
SELECT direction, start_time, SUM(coalesce("count", 0))::BIGINT AS total,
       CASE WHEN length(direction) > 30 THEN substring(direction, 1, 30) || '...' ELSE direction END AS label
FROM traffic_counts WHERE direction IN (SELECT direction FROM top) AND start_time IS NOT NULL
GROUP BY direction, start_time
