WITH copied AS (
    SELECT doc, 'heap/lpw/' || table_name || '/datenum=' || datenum || '/'
                || replace(regexp_replace(object_key, '^[^/]+/[^/]+/', ''), table_name || '/', '') AS target_key
    FROM table_lines JOIN classified_syncs USING (sync_id) ANTI JOIN done_marks USING (sync_id)
    WHERE application = 'lpw'
    QUALIFY object_key = max(object_key) OVER (PARTITION BY target_key)
), afterwards AS (
    SELECT target_key AS object_key, TRUE AS is_new FROM copied WHERE doc IS NOT NULL
    UNION ALL
    SELECT object_key, FALSE FROM lake_records WHERE object_key NOT IN (SELECT target_key FROM copied)
), counted AS (
    SELECT 'heap_lpw_' || split_part(object_key, '/', 3) AS table_name, split_part(object_key, '/', 4)[9:] AS datenum,
           count(*) AS record_count, count(*) FILTER (is_new) AS copied_count
    FROM afterwards
    WHERE regexp_matches(object_key, '^heap/lpw/[^/]+/datenum=[^/]+/') AND NOT ends_with(object_key, '/_MANIFEST')
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM catalog_partitions p
                  WHERE database_name = 'datalake_raw' AND p.table_name = c.table_name AND partition_value = datenum) AS was_registered
FROM counted c
