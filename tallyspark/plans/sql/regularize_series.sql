-- Gap-free 15-minute series per category, gaps 0.
WITH sums AS (
  SELECT category AS grp, time_bucket(INTERVAL 15 MINUTE, start_time) AS b,
         SUM(coalesce("count", 0))::DOUBLE AS v
  FROM traffic_counts WHERE category IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
bounds AS (SELECT grp, min(b) AS f, max(b) AS l FROM sums GROUP BY grp),
grid AS (SELECT grp, f, unnest(generate_series(f, l, INTERVAL 15 MINUTE)) AS b FROM bounds),
series AS (
  SELECT g.grp, g.b AS start_time, coalesce(s.v, 0.0) AS value, g.f AS first_bucket,
         ((epoch(g.b) - epoch(g.f)) / 900)::BIGINT AS idx, s.v IS NOT NULL AS has_rows,
         count(*) OVER (PARTITION BY g.grp) AS n
  FROM grid g LEFT JOIN sums s ON s.grp = g.grp AND s.b = g.b)
SELECT grp AS category, start_time, value FROM series
