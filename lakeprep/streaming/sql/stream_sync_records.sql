SELECT application, table_name, datenum, count(DISTINCT body) AS record_count
FROM table_lines JOIN classified_syncs USING (sync_id) ANTI JOIN done_marks USING (sync_id)
WHERE is_data AND application IS NOT NULL AND doc IS NOT NULL
GROUP BY ALL
