WITH arrived AS (
    SELECT regexp_extract(object_key, '^manifests/([^/]+)\.json$', 1) AS sync_id, last_modified AS manifest_time
    FROM vendor_objects WHERE sync_id != ''
), sizes AS (
    SELECT sync_id, count(*) AS files, sum(size_bytes) AS bytes FROM vendor_files WHERE sync_id != 'manifests' GROUP BY ALL
)
SELECT sync_id,
       CASE WHEN manifest_time IS NULL AND done_time IS NULL THEN 'incomplete' WHEN manifest_time IS NULL THEN 'expired'
            WHEN done_time IS NULL THEN 'pending' ELSE 'done' END AS sync_state,
       manifest_time, done_time, coalesce(files, 0) AS file_count, CAST(coalesce(bytes, 0) AS BIGINT) AS total_bytes
FROM arrived FULL JOIN done_marks USING (sync_id) FULL JOIN sizes USING (sync_id)
