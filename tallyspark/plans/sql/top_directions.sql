-- The ten directions with the largest total count, ties by direction.
SELECT direction, total, row_number() OVER (ORDER BY total DESC, direction COLLATE "binary")::INT AS rank
FROM (SELECT direction, SUM(coalesce("count", 0))::BIGINT AS total FROM traffic_counts
      WHERE direction IS NOT NULL GROUP BY direction) t
ORDER BY total DESC, direction COLLATE "binary" LIMIT 10
