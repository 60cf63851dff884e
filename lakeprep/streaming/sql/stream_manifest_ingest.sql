SELECT sync_id, application, datenum, CASE WHEN application IS NULL THEN 'quarantined' ELSE 'accepted' END AS outcome,
       count(object_key) AS file_count, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM classified_syncs ANTI JOIN done_marks USING (sync_id) LEFT JOIN vendor_files USING (sync_id)
GROUP BY ALL
