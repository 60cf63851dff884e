WITH marked AS (
    SELECT * REPLACE (coalesce((SELECT strftime(CAST(last_modified AS DATE) - 1, '%Y%m%d')
                                FROM landing_files WHERE object_key = 'rni/'), '20191209') AS datenum)
    FROM landed_files
)
SELECT object_key AS source_key,
       'rni_new_latest/' || keeper || '/' || plan_owner || '/datenum=' || datenum || '/' || split_part(tail, '/', 1) AS target_key,
       datenum, size_bytes, object_key = max(object_key) OVER (PARTITION BY target_key) AS kept
FROM marked
