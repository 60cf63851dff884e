WITH starts AS (
    SELECT database_name, table_name, regexp_replace(table_location, '/?$', '/') || partition_key || '=' AS start FROM catalog_tables
), files AS (
    SELECT *, regexp_extract(object_key[length(start) + 1:], '^([^/]+)/', 1) AS partition_value
    FROM starts JOIN lake_objects ON starts_with(object_key, start)
    WHERE NOT regexp_matches(object_key, '/(_MANIFEST)?$')
)
SELECT database_name, table_name, partition_value, start || partition_value || '/' AS partition_location,
       count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM files ANTI JOIN catalog_partitions USING (database_name, table_name, partition_value)
WHERE partition_value != ''
GROUP BY ALL
