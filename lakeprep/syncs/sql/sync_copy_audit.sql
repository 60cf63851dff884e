WITH plan AS (
    SELECT f.*, done_time,
           'heap/' || coalesce(application, '') || '/' || table_name || '/datenum=' || datenum || '/' || lake_name AS target_key
    FROM vendor_files f JOIN classified_syncs USING (sync_id) JOIN done_marks USING (sync_id)
    WHERE pageviews_columns + users_columns IS NOT NULL
)
SELECT p.object_key AS source_key, sync_id, target_key,
       CASE WHEN t.object_key IS NOT NULL THEN 'differs' WHEN p.last_modified > done_time THEN 'arrived_late' ELSE 'missing' END AS problem,
       p.size_bytes AS source_bytes, t.size_bytes AS target_bytes
FROM plan p LEFT JOIN lake_objects t ON t.object_key = target_key
WHERE t.size_bytes IS DISTINCT FROM p.size_bytes OR t.etag != p.etag
