-- Total count per category with its rank (largest first, ties by name).
SELECT category, total, row_number() OVER (ORDER BY total DESC, category)::INT AS rank
FROM (SELECT category, SUM(coalesce("count", 0))::BIGINT AS total FROM traffic_counts
      WHERE category IS NOT NULL GROUP BY category) t
