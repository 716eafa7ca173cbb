-- Rejected feed rows per feed, site and first failing test.
SELECT 'od' AS feed, site, CASE WHEN Category IS NULL THEN 'null_category'
                                WHEN StartTime IS NULL THEN 'null_time' ELSE 'null_count' END AS reason,
       COUNT(*)::BIGINT AS "rows"
FROM od_feed WHERE Category IS NULL OR StartTime IS NULL OR "Count" IS NULL GROUP BY ALL
UNION ALL
SELECT 'gate', site, CASE WHEN category IS NULL THEN 'null_category' ELSE 'null_time' END, COUNT(*)::BIGINT
FROM gate_crossings WHERE category IS NULL OR trajectory_start_time IS NULL GROUP BY ALL
