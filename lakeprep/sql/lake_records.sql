-- The lake lines that hold a JSON object.
SELECT object_key, line_no, TRY_CAST(body AS JSON) AS doc,
       nullif(regexp_extract(object_key, '^(data-quality|enrollments|fees|rnl)/', 1), '') AS raw_folder,
       NOT ends_with(object_key, '/_MANIFEST') AS is_data
FROM lake_lines
WHERE json_type(doc) = 'OBJECT'
