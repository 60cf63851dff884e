-- The lines in table folders of syncs. doc is null unless the line is a JSON object.
SELECT *, split_part(object_key, '/', 1) AS sync_id, split_part(object_key, '/', 2) AS table_name,
       NOT regexp_matches(object_key, '/(_MANIFEST)?$') AS is_data,
       CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc,
       map_from_entries([(k, TRY_CAST(doc ->> k AS BIGINT)) FOR k IN list_distinct(json_keys(doc))
                         IF json_type(doc -> k) IN ('BIGINT', 'UBIGINT')]) AS integers
FROM sync_lines
WHERE regexp_matches(object_key, '^[^/]+/[^/]+/')
