WITH newest AS (
    SELECT split_part(split_part(object_key, '/', 2), '.', 1) AS sync_id
    FROM vendor_objects WHERE regexp_matches(object_key, '^manifests/[^/]+\.json$')
    ORDER BY last_modified DESC, object_key LIMIT 1
)
SELECT object_key AS source_key, sync_id, split_part(object_key, '/', 2) AS table_name, '20191210' AS datenum,
       regexp_replace(object_key, '^[^/]+/([^/]+)/', 'heap/\1/datenum=20191210/') AS target_key, size_bytes,
       (SELECT count(*) FROM sync_lines l WHERE l.object_key = o.object_key) AS line_count
FROM vendor_objects o JOIN newest ON split_part(object_key, '/', 1) = sync_id
WHERE regexp_matches(object_key, '^[^/]+/[^/]+/')
