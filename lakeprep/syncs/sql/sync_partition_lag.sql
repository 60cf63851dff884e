WITH lags AS (
    SELECT table_name, CAST(CAST(last_modified AS DATE) - 1 - CAST(epoch_ms(integers['time']) AS DATE) AS INT) AS lag_days,
           count(*) AS record_count
    FROM table_lines JOIN classified_syncs USING (sync_id)
    WHERE integers['time'] IS NOT NULL GROUP BY ALL
)
SELECT *, sum(record_count) OVER (PARTITION BY table_name ORDER BY lag_days)
          / sum(record_count) OVER (PARTITION BY table_name) AS cumulative_share
FROM lags
