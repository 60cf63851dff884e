WITH views AS (
    SELECT application, integers, count(*) OVER same_event - 1 AS resent
    FROM table_lines JOIN classified_syncs USING (sync_id)
    WHERE table_name = 'pageviews' AND application IS NOT NULL AND integers['event_id'] IS NOT NULL AND integers['time'] IS NOT NULL
    WINDOW same_event AS (PARTITION BY application, integers['event_id'])
    QUALIFY row_number() OVER (same_event ORDER BY integers['time'], object_key, line_no) = 1
)
SELECT application, CAST(epoch_ms(integers['time']) AS DATE) AS view_day, count(*) AS view_count,
       count(DISTINCT integers['user_id']) AS visitor_count, count(DISTINCT integers['session_id']) AS session_count,
       CAST(sum(resent) AS BIGINT) AS resent_count
FROM views GROUP BY ALL
