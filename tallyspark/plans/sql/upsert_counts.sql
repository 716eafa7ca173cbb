-- The stored counts after merging the fresh rollups: one row per fresh key with its summed count,
-- stored rows of other keys unchanged (ids are left out: matched keys keep their smallest id, new keys get new ones).
WITH fresh AS ((SELECT direction, category, start_time, start_time + INTERVAL 15 MINUTE AS end_time,
       15.0::DOUBLE AS "interval", device_id, SUM(cnt)::BIGINT AS "count"
FROM (
  SELECT coalesce(Origin, 'unknown') || ' - ' || coalesce(Destination, 'unknown') AS direction,
         Category AS category,
         time_bucket(INTERVAL 15 MINUTE, StartTime) AS start_time,
         CASE WHEN nullif(regexp_replace(port, '^[ \t]+|[ \t]+$', '', 'g'), '') IS NULL
                THEN regexp_replace(coalesce(DeviceID, 'unknown'), '^[ \t]+|[ \t]+$', '', 'g')
              ELSE regexp_replace(coalesce(DeviceID, 'unknown'), '^[ \t]+|[ \t]+$', '', 'g') || ':' ||
                   regexp_replace(port, '^[ \t]+|[ \t]+$', '', 'g') END AS device_id,
         trunc("Count")::BIGINT AS cnt
  FROM od_feed
  WHERE Category IS NOT NULL AND StartTime IS NOT NULL AND "Count" IS NOT NULL
) t
GROUP BY direction, category, start_time, device_id) UNION ALL (SELECT direction, category, start_time, start_time + INTERVAL 15 MINUTE AS end_time,
       15.0::DOUBLE AS "interval", device_id, COUNT(*)::BIGINT AS "count"
FROM (
  SELECT coalesce(name, 'unknown') AS direction, category,
         time_bucket(INTERVAL 15 MINUTE, trajectory_start_time) AS start_time,
         CASE WHEN nullif(regexp_replace(port, '^[ \t]+|[ \t]+$', '', 'g'), '') IS NULL
                THEN regexp_replace(coalesce(device_id, 'unknown'), '^[ \t]+|[ \t]+$', '', 'g')
              ELSE regexp_replace(coalesce(device_id, 'unknown'), '^[ \t]+|[ \t]+$', '', 'g') || ':' ||
                   regexp_replace(port, '^[ \t]+|[ \t]+$', '', 'g') END AS device_id
  FROM gate_crossings
  WHERE category IS NOT NULL AND trajectory_start_time IS NOT NULL
) t
GROUP BY direction, category, start_time, device_id)),
nk AS (SELECT direction, category, start_time, device_id, SUM("count")::BIGINT AS "count" FROM fresh GROUP BY ALL),
kept AS (
  SELECT t.direction, t.category, t.start_time, t.end_time, t."interval", t.device_id, t."count"
  FROM traffic_counts t
  WHERE NOT EXISTS (SELECT 1 FROM nk WHERE nk.direction = t.direction AND nk.category = t.category
                    AND nk.start_time = t.start_time AND nk.device_id = t.device_id))
SELECT * FROM kept
UNION ALL
SELECT direction, category, start_time, start_time + INTERVAL 15 MINUTE, 15.0::DOUBLE, device_id, "count" FROM nk
