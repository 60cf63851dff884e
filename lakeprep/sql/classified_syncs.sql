-- Every manifest with its column counts and application.
WITH parsed AS (
    SELECT regexp_extract(object_key, '^manifests/([^/]+)\.json$', 1) AS sync_id, last_modified,
           strftime(CAST(last_modified AS DATE) - 1, '%Y%m%d') AS datenum,
           coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', FALSE) AS readable,
           from_json(TRY_CAST(body AS JSON) -> '$.tables', '[{"name": "VARCHAR", "columns": ["VARCHAR"]}]') AS entries
    FROM sync_manifests
    WHERE sync_id != ''
)
SELECT *,
       CAST([len(e.columns) FOR e IN entries IF e.name = 'pageviews'][1] AS INT) AS pageviews_columns,
       CAST([len(e.columns) FOR e IN entries IF e.name = 'users'][1] AS INT) AS users_columns,
       CASE pageviews_columns || '/' || users_columns
           WHEN '39/9' THEN 'fpt' WHEN '33/13' THEN 'main' WHEN '33/6' THEN 'lpw' END AS application
FROM parsed
