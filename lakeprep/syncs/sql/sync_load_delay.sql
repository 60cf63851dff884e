WITH syncs AS (
    SELECT CAST(last_modified AS DATE) AS arrival_day, CAST(done_time AS DATE) AS done_day,
           (epoch_us(done_time) - epoch_us(last_modified)) / 1e6 AS delay
    FROM vendor_objects LEFT JOIN done_marks ON object_key = 'manifests/' || sync_id || '.json'
    WHERE regexp_matches(object_key, '^manifests/[^/]+\.json$')
)
SELECT arrival_day, count(*) AS sync_count, count(delay) AS done_count, median(delay) AS median_delay_s, max(delay) AS max_delay_s,
       (SELECT count(*) FROM syncs o
        WHERE o.arrival_day <= s.arrival_day AND coalesce(o.done_day > s.arrival_day, TRUE)) AS backlog
FROM syncs s GROUP BY arrival_day
