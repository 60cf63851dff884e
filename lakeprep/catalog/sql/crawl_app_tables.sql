WITH crawled AS (
    SELECT DISTINCT object_key, 'heap_lpw_' || split_part(object_key, '/', 3) AS table_name
    FROM lake_records WHERE is_data AND regexp_matches(object_key, '^heap/lpw/[^/]+/')
), found AS (
    SELECT table_name, column_name, list_sort(list_distinct(list(value_type))) AS types
    FROM lake_fields JOIN crawled USING (object_key) GROUP BY ALL
), typed AS (
    SELECT *, CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['bigint', 'double'] THEN 'double' ELSE 'string' END AS found_type
    FROM found
), known AS (SELECT * FROM raw_catalog_columns SEMI JOIN crawled USING (table_name))
SELECT table_name, column_name, CASE WHEN known.column_name IS NULL THEN found_type ELSE known.data_type END AS data_type,
       found_type, known.column_name IS NULL AS is_new
FROM typed FULL JOIN known USING (table_name, column_name)
