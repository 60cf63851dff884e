-- The data files of all syncs.
SELECT *, split_part(object_key, '/', 1) AS sync_id, split_part(object_key, '/', 2) AS table_name,
       replace(regexp_replace(object_key, '^[^/]+/[^/]+/', ''), table_name || '/', '') AS lake_name
FROM vendor_objects
WHERE regexp_matches(object_key, '^[^/]+/[^/]+/') AND NOT regexp_matches(object_key, '/(_MANIFEST)?$')
