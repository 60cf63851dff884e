-- Every top-level field of every lake record, with the type of its value.
SELECT object_key, line_no, raw_folder, is_data, lower(field.key) AS column_name, field.value,
       CASE field.type
           WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' END AS value_type
FROM lake_records, json_each(doc) AS field
