WITH declared AS (
    SELECT database_name, table_name, regexp_replace(table_location, '/?$', '/') AS prefix,
           lower(entry.column_name) AS name, entry.data_type
    FROM (SELECT *, unnest(table_columns) AS entry, generate_subscripts(table_columns, 1) AS place FROM catalog_tables)
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, name ORDER BY place) = 1
)
SELECT database_name, table_name, column_name, data_type, value_type,
       count(*) AS value_count, min(object_key) AS example_key
FROM declared JOIN lake_fields ON column_name = name AND starts_with(object_key, prefix)
WHERE is_data AND data_type NOT IN ('string', value_type) AND (data_type, value_type) != ('double', 'bigint')
GROUP BY ALL
