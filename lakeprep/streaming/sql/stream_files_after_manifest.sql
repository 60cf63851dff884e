SELECT DISTINCT split_part(f.object_key, '/', 1) AS sync_id, f.object_key, f.event_time AS file_time, m.event_time AS manifest_time
FROM object_notices f
JOIN object_notices m ON m.object_key = 'manifests/' || split_part(f.object_key, '/', 1) || '.json'
WHERE regexp_matches(f.object_key, '^[^/]+/[^/]+/') AND NOT regexp_matches(f.object_key, '/(_MANIFEST)?$')
  AND f.event_time > m.event_time AND f.event_time <= m.event_time + INTERVAL 24 HOUR
