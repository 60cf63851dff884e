SELECT object_key AS source_key, CASE WHEN keeper IS NULL THEN 'bad_path' ELSE 'routed' END AS outcome,
       keeper, plan_owner, datenum,
       'rni_new_latest/' || keeper || '/' || plan_owner || '/datenum=' || datenum || '/' || tail AS target_key,
       len(regexp_extract_all(f.body, '[^\n]*\n|[^\n]+')) AS line_count
FROM landing_files f LEFT JOIN landed_files USING (object_key)
WHERE starts_with(object_key, 'rni/') AND NOT ends_with(object_key, '/')
