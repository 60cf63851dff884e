SELECT date_trunc('hour', event_time) AS hour_start,
       CASE WHEN regexp_matches(object_key, '^manifests/[^/]+\.json$') THEN 'manifest'
            WHEN regexp_matches(object_key, '^manifests/|/(_MANIFEST)?$') THEN 'other'
            WHEN regexp_matches(object_key, '^[^/]+/[^/]+/') THEN 'data' ELSE 'other' END AS object_kind,
       count(*) AS notice_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT notice_id, object_key, size_bytes, event_time FROM object_notices)
GROUP BY ALL
