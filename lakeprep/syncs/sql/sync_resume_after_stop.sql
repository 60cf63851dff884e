WITH plan AS (
    SELECT f.*, 'heap/' || application || '/' || table_name || '/datenum=' || datenum || '/' || lake_name AS target_key
    FROM vendor_files f JOIN classified_syncs USING (sync_id) ANTI JOIN done_marks USING (sync_id)
    WHERE application IS NOT NULL
)
SELECT p.object_key AS source_key, sync_id, target_key,
       CASE WHEN t.object_key IS NULL THEN 'copy'
            WHEN t.size_bytes = p.size_bytes AND t.etag = p.etag THEN 'skip' ELSE 'replace' END AS action,
       CASE WHEN action = 'skip' THEN 0 ELSE p.size_bytes END AS bytes_to_copy
FROM plan p LEFT JOIN lake_objects t ON t.object_key = target_key
