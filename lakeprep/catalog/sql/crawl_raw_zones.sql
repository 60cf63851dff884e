WITH found AS (
    SELECT replace(raw_folder, '-', '_') AS table_name, column_name, list_sort(list_distinct(list(value_type))) AS types,
           count(DISTINCT (object_key, line_no)) FILTER (value_type IS NOT NULL) AS filled
    FROM lake_fields WHERE raw_folder IS NOT NULL GROUP BY ALL
), known AS (
    SELECT * FROM raw_catalog_columns WHERE table_name IN (SELECT replace(raw_folder, '-', '_') FROM lake_records)
)
SELECT table_name, column_name, data_type AS old_type,
       CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['bigint', 'double'] THEN 'double'
            WHEN types IS NOT NULL THEN 'string' END AS new_type,
       CASE WHEN known.column_name IS NULL THEN 'added' WHEN types IS NULL THEN 'dropped'
            WHEN new_type = old_type THEN 'same' ELSE 'retyped' END AS outcome,
       coalesce(len(types) > 1 AND types != ['bigint', 'double'], FALSE) AS has_conflict, coalesce(filled, 0) AS filled_count
FROM found FULL JOIN known USING (table_name, column_name)
