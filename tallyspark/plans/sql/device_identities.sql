-- Raw (device, port) pairs of both feeds with their stored identity and row count.
SELECT raw_device, raw_port,
       CASE WHEN nullif(regexp_replace(raw_port, '^[ \t]+|[ \t]+$', '', 'g'), '') IS NULL
              THEN regexp_replace(coalesce(raw_device, 'unknown'), '^[ \t]+|[ \t]+$', '', 'g')
            ELSE regexp_replace(coalesce(raw_device, 'unknown'), '^[ \t]+|[ \t]+$', '', 'g') || ':' ||
                 regexp_replace(raw_port, '^[ \t]+|[ \t]+$', '', 'g') END AS device_identity,
       COUNT(*)::BIGINT AS "rows"
FROM (SELECT DeviceID AS raw_device, port AS raw_port FROM od_feed
      UNION ALL SELECT device_id, port FROM gate_crossings) t
GROUP BY raw_device, raw_port
