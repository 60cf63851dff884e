SELECT database_name, table_name, column_name, count(DISTINCT (object_key, line_no)) AS record_count, min(object_key) AS example_key
FROM (SELECT *, regexp_replace(table_location, '/?$', '/') AS prefix, [lower(e.column_name) FOR e IN table_columns] AS known
      FROM catalog_tables)
JOIN lake_fields ON starts_with(object_key, prefix)
WHERE is_data AND NOT coalesce(list_contains(known, column_name), FALSE)
GROUP BY ALL
