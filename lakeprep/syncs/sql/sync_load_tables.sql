SELECT application, table_name, datenum, count(DISTINCT sync_id) AS sync_count, count(DISTINCT object_key) AS file_count,
       count(doc) AS record_count, count(*) - count(doc) AS rejected_count
FROM table_lines JOIN classified_syncs USING (sync_id) ANTI JOIN done_marks USING (sync_id)
WHERE is_data AND application IS NOT NULL
GROUP BY ALL
