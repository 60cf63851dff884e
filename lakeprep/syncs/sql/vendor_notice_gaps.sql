SELECT o.object_key, regexp_full_match(o.object_key, 'manifests/[^/]+\.json') AS is_manifest, last_modified,
       min(received_at) AS first_received,
       CASE WHEN first_received IS NULL THEN 'lost' ELSE 'late' END AS problem
FROM vendor_objects o LEFT JOIN object_notices n ON n.object_key = o.object_key AND event_time = last_modified
GROUP BY o.object_key, last_modified
HAVING first_received IS NULL OR first_received > last_modified + INTERVAL 60 MINUTES
