SELECT application, integers['user_id'] AS user_id, integers['last_modified'] AS last_modified_ms,
       doc ->> 'identity' AS user_identity, doc ->> 'segment' AS segment, sync_id,
       count(DISTINCT last_modified_ms) OVER (PARTITION BY application, user_id) AS version_count
FROM table_lines JOIN classified_syncs USING (sync_id)
WHERE table_name = 'users' AND application IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application, user_id ORDER BY last_modified_ms DESC, object_key DESC, line_no DESC) = 1
