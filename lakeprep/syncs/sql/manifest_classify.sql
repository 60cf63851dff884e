SELECT sync_id, datenum, pageviews_columns, users_columns, application,
       CASE WHEN NOT readable THEN 'unreadable' WHEN pageviews_columns + users_columns IS NULL THEN 'missing_table'
            WHEN application IS NULL THEN 'unknown_counts' ELSE 'ok' END AS verdict
FROM classified_syncs
