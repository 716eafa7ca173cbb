-- Context-median forecast error of every category bucket with 256 earlier buckets.
WITH sums AS (
  SELECT category AS grp, time_bucket(INTERVAL 15 MINUTE, start_time) AS b,
         SUM(coalesce("count", 0))::DOUBLE AS v
  FROM traffic_counts WHERE category IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
bounds AS (SELECT grp, min(b) AS f, max(b) AS l FROM sums GROUP BY grp),
grid AS (SELECT grp, f, unnest(generate_series(f, l, INTERVAL 15 MINUTE)) AS b FROM bounds),
series AS (
  SELECT g.grp, g.b AS start_time, coalesce(s.v, 0.0) AS value,
         ((epoch(g.b) - epoch(g.f)) / 900)::BIGINT AS idx
  FROM grid g LEFT JOIN sums s ON s.grp = g.grp AND s.b = g.b),
fc AS (
  SELECT grp, start_time, value, idx,
         median(value) OVER w AS forecast
  FROM series
  WINDOW w AS (PARTITION BY grp ORDER BY idx ROWS BETWEEN 256 PRECEDING AND 1 PRECEDING)),
err AS (SELECT grp, start_time, value, forecast, abs(value - forecast) AS error FROM fc WHERE idx >= 256),
thr AS (SELECT quantile_cont(error, 0.99) AS t, count(*) AS n FROM err),
lab AS (SELECT e.*, coalesce(t > 0 AND error >= t, false) AS is_anomaly FROM err e, thr)
SELECT grp AS category, start_time, value, forecast, error, is_anomaly FROM lab
