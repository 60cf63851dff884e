SELECT object_key, regexp_extract(object_key, '^((?:[^/]*/)*?)date(?:num)?=[^/]*/', 1) AS table_root,
       first(object_key) OVER (PARTITION BY table_root, etag, size_bytes ORDER BY last_modified, object_key) AS original_key, size_bytes
FROM lake_objects
WHERE size_bytes > 0 AND regexp_matches(object_key, '(^|/)date(num)?=[^/]*/') AND NOT regexp_matches(object_key, '/(_MANIFEST)?$')
QUALIFY object_key != original_key
