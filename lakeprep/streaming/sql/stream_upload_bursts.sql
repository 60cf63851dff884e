WITH notices AS (
    SELECT DISTINCT split_part(object_key, '/', 1) AS sync_id, notice_id, object_key, size_bytes, event_time
    FROM object_notices WHERE regexp_matches(object_key, '^[^/]+/') AND sync_id != 'manifests'
), starts AS (
    SELECT DISTINCT sync_id, event_time AS first_time FROM notices n
    WHERE NOT EXISTS (SELECT 1 FROM notices o WHERE o.sync_id = n.sync_id
                      AND o.event_time < n.event_time AND o.event_time >= n.event_time - INTERVAL 30 MINUTE)
)
SELECT n.sync_id, first_time, max(event_time) AS last_time, count(*) AS notice_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM notices n ASOF JOIN starts s ON n.sync_id = s.sync_id AND event_time >= first_time
GROUP BY ALL
