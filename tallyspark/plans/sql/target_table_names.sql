-- Target table per site: site setting, else the name derived from the database.
SELECT site, CASE WHEN nullif(trim(table_name), '') IS NOT NULL THEN trim(table_name)
                  WHEN database IS NULL OR trim(database) = '' THEN NULL
                  ELSE 'traffic_counts_from_' || regexp_replace(database, '[ -]', '_', 'g') END AS target_table,
       CASE WHEN nullif(trim(table_name), '') IS NULL AND (database IS NULL OR trim(database) = '')
            THEN 'failed' ELSE 'ok' END AS status
FROM sites
