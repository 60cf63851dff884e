-- The syncs that the lake has marked as done.
SELECT regexp_extract(object_key, '^heap/manifests/([^/]+)\.json$', 1) AS sync_id, last_modified AS done_time
FROM lake_objects
WHERE sync_id != ''
