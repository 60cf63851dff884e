WITH names AS (
    SELECT sync_id, unnest(entries).name AS table_name FROM classified_syncs
    UNION SELECT sync_id, table_name FROM vendor_files
), sizes AS (SELECT sync_id, table_name, count(*) AS files, sum(size_bytes) AS bytes FROM vendor_files GROUP BY ALL)
SELECT sync_id, table_name, CAST(coalesce(len([e FOR e IN entries IF e.name = table_name]), 0) AS INT) AS entry_count,
       CAST([len(e.columns) FOR e IN entries IF e.name = table_name][1] AS INT) AS column_count,
       coalesce(files, 0) AS file_count, CAST(coalesce(bytes, 0) AS BIGINT) AS total_bytes,
       CASE WHEN entry_count = 0 THEN 'undeclared' WHEN file_count = 0 THEN 'no_files' ELSE 'ok' END AS verdict
FROM names JOIN classified_syncs USING (sync_id) LEFT JOIN sizes USING (sync_id, table_name)
WHERE readable AND table_name IS NOT NULL
