WITH counted AS (
    SELECT database_name, table_name, partition_value, regexp_replace(partition_location, '/?$', '/') AS folder,
           count(object_key) AS file_count, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
           count(*) FILTER (last_modified > create_time) AS late_files
    FROM (SELECT *, regexp_replace(partition_location, '/?$', '/') AS prefix FROM catalog_partitions)
    LEFT JOIN (SELECT * FROM lake_objects WHERE NOT regexp_matches(object_key, '/(_MANIFEST)?$')) ON starts_with(object_key, prefix)
    GROUP BY ALL
)
SELECT database_name, table_name, partition_value,
       CASE WHEN table_location IS NULL THEN 'no_table'
            WHEN NOT starts_with(folder, regexp_replace(table_location, '/?$', '/')) THEN 'outside'
            WHEN total_bytes = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       file_count, total_bytes, late_files
FROM counted LEFT JOIN catalog_tables USING (database_name, table_name)
