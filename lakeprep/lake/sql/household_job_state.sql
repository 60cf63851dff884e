WITH events AS (
    SELECT object_key, line_no, unnest(from_json(doc, '{"job_id": "BIGINT", "event_id": "BIGINT", "time": "BIGINT",
                                                        "household_id": "BIGINT", "status": "VARCHAR"}'))
    FROM lake_records
    WHERE starts_with(object_key, 'eventbus/household_job_updated/')
      AND len([t FOR t IN json_type(doc, ['$.job_id', '$.event_id', '$.time']) IF t IN ('BIGINT', 'UBIGINT')]) = 3
)
SELECT job_id, household_id, status AS job_status, min(time) OVER job AS first_time_ms, max(time) OVER job AS last_time_ms,
       count(DISTINCT event_id) OVER job AS event_count, coalesce(bool_or(status = 'failed') OVER job, FALSE) AS ever_failed
FROM events
WINDOW job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (job ORDER BY time DESC, event_id DESC, object_key DESC, line_no DESC) = 1
