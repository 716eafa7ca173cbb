-- Bucket totals and flags beside each bucket's flagged rows.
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
  FROM grid g LEFT JOIN sums s ON s.grp = g.grp AND s.b = g.b),
fitted AS (SELECT *, idx % 96 AS phase FROM series WHERE n >= 96),
prof AS (SELECT grp, phase, avg(value) AS profile, count(*) AS buckets FROM fitted GROUP BY grp, phase),
resid AS (SELECT f.*, p.profile, abs(f.value - p.profile) AS r
          FROM fitted f JOIN prof p ON p.grp = f.grp AND p.phase = f.phase),
bnd AS (SELECT grp, min(first_bucket) AS first_bucket, max(n) AS buckets,
               quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.75) AS q3 FROM resid GROUP BY grp),
verd AS (SELECT r.*, b.q3 + 3 * (b.q3 - b.q1) AS bound, r.r > b.q3 + 3 * (b.q3 - b.q1) AS is_anomaly
         FROM resid r JOIN bnd b ON b.grp = r.grp),
feat AS (
  SELECT id, CASE WHEN direction IS NULL OR direction = '' THEN 'unknown' ELSE direction END AS direction,
         category, start_time, end_time, "interval", device_id, "count",
         (isodow(start_time) - 1)::INT AS weekday, hour(start_time)::INT AS hour, start_time::DATE AS date
  FROM traffic_counts),
rep AS (
  SELECT f.*, 1.0::DOUBLE AS anomaly_score, CASE WHEN "count" IS NULL OR "count" = 0 THEN 'data_lack' WHEN weekday >= 5 THEN 'weekday'
            WHEN "count" < 10 THEN 'data_lack' ELSE 'unknown' END AS reason
  FROM feat f JOIN verd v ON v.grp = f.category
                         AND v.start_time = time_bucket(INTERVAL 15 MINUTE, f.start_time)
  WHERE v.is_anomaly),
scored AS (
  SELECT t.category, t.start_time, t."count", v.grp IS NOT NULL AS hit
  FROM traffic_counts t LEFT JOIN (SELECT grp, start_time FROM verd WHERE is_anomaly) v
    ON v.grp = t.category AND v.start_time = time_bucket(INTERVAL 15 MINUTE, t.start_time)),
flags AS (
  SELECT category, start_time, SUM(coalesce("count", 0))::BIGINT AS total, bool_or(hit) AS is_anomaly
  FROM scored WHERE category IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
SELECT f.category, f.start_time, f.total, f.is_anomaly, r.id, r."count", r.reason
FROM flags f LEFT JOIN rep r ON r.category = f.category AND r.start_time = f.start_time
