WITH first_sent AS (
    SELECT application, table_name, integers['event_id'] AS event_id, integers['time'] AS time_ms,
           CAST(epoch_ms(time_ms) AS DATE) AS event_day, object_key AS source_key, integers['user_id'] AS user_id,
           integers['session_id'] AS session_id, IF(json_type(doc -> 'path') = 'VARCHAR', doc ->> 'path', NULL) AS path
    FROM table_lines JOIN classified_syncs USING (sync_id)
    WHERE application IS NOT NULL AND is_data AND table_name NOT IN ('users', 'user_migrations')
      AND event_id IS NOT NULL AND time_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application, table_name, event_id ORDER BY time_ms, object_key, line_no) = 1
)
SELECT e.*, coalesce(r.final_user_id, e.user_id) AS final_user_id, u.segment
FROM first_sent e
LEFT JOIN visitor_id_resolution r ON r.from_user_id = e.user_id
LEFT JOIN site_users_upsert u ON u.application = e.application AND u.user_id = coalesce(r.final_user_id, e.user_id)
