WITH pending AS (
    SELECT sync_id, coalesce(application, '') AS application, datenum
    FROM classified_syncs ANTI JOIN done_marks USING (sync_id)
    WHERE pageviews_columns + users_columns IS NOT NULL
), objects AS (
    SELECT object_key, split_part(object_key, '/', 1) AS sync_id, regexp_replace(object_key, '^[^/]*/?', '') AS tail,
           split_part(tail, '/', 1) AS table_name
    FROM vendor_objects WHERE tail NOT IN ('', 'property_definitions.json')
)
SELECT object_key AS source_key,
       'heap/' || application || '/' || table_name || '/datenum=' || datenum || '/' || replace(tail, table_name || '/', '') AS target_key,
       sync_id, application, datenum, FALSE AS is_mark
FROM objects JOIN pending USING (sync_id)
UNION ALL
SELECT 'manifests/' || sync_id || '.json', 'heap/manifests/' || sync_id || '.json', sync_id, application, datenum, TRUE
FROM pending
