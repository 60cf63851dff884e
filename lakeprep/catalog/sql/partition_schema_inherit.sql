WITH expected AS (
    SELECT database_name, table_name, partition_value, object_key, line_no,
           unnest(list_distinct([entry.column_name FOR entry IN table_columns])) AS column_name
    FROM (SELECT *, regexp_replace(partition_location, '/?$', '/') AS prefix FROM catalog_partitions)
    JOIN catalog_tables USING (database_name, table_name)
    JOIN lake_records ON starts_with(object_key, prefix) AND is_data
), filled AS (SELECT DISTINCT object_key, line_no, column_name AS name FROM lake_fields WHERE value_type IS NOT NULL)
SELECT database_name, table_name, partition_value, column_name, count(*) AS record_count, count(name) AS filled_count
FROM expected e
LEFT JOIN filled f ON e.object_key = f.object_key AND e.line_no = f.line_no AND lower(column_name) = name
GROUP BY ALL
