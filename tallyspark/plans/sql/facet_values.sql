-- Distinct non-NULL categories in code point order.
SELECT category, row_number() OVER (ORDER BY category COLLATE "binary")::INT AS position
FROM (SELECT DISTINCT category FROM traffic_counts WHERE category IS NOT NULL) t
