-- Rolled-up vehicles per registered site and category, per feed and in total.
WITH od AS (
  SELECT site, Category AS category, SUM(trunc("Count")::BIGINT) AS od_count FROM od_feed
  WHERE Category IS NOT NULL AND StartTime IS NOT NULL AND "Count" IS NOT NULL
    AND site IN (SELECT site FROM sites) GROUP BY ALL),
gate AS (
  SELECT site, category, COUNT(*) AS gate_count FROM gate_crossings
  WHERE category IS NOT NULL AND trajectory_start_time IS NOT NULL
    AND site IN (SELECT site FROM sites) GROUP BY ALL)
SELECT coalesce(od.site, gate.site) AS site, coalesce(od.category, gate.category) AS category,
       coalesce(od_count, 0)::BIGINT AS od_count, coalesce(gate_count, 0)::BIGINT AS gate_count,
       (coalesce(od_count, 0) + coalesce(gate_count, 0))::BIGINT AS total
FROM od FULL OUTER JOIN gate ON od.site = gate.site AND od.category = gate.category
