-- Display label of each distinct stored direction.
SELECT direction, CASE WHEN length(direction) > 30 THEN substring(direction, 1, 30) || '...' ELSE direction END AS label,
       length(direction)::INT AS chars
FROM (SELECT DISTINCT direction FROM traffic_counts WHERE direction IS NOT NULL) t
