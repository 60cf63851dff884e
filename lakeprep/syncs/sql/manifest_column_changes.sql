WITH firsts AS (
    SELECT application, sync_id, last_modified, entry.name AS table_name, list_distinct(entry.columns) AS names
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM classified_syncs)
    WHERE application IS NOT NULL AND entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sync_id, entry.name ORDER BY place) = 1
), steps AS (
    SELECT *, lag(sync_id) OVER in_order AS previous_sync_id, lag(names) OVER in_order AS old_names
    FROM firsts WHERE names IS NOT NULL
    WINDOW in_order AS (PARTITION BY application, table_name ORDER BY last_modified, sync_id)
)
SELECT sync_id, table_name, column_name, application, previous_sync_id,
       CASE WHEN list_contains(names, column_name) THEN 'added' ELSE 'removed' END AS change_kind
FROM (SELECT *, unnest(names || old_names) AS column_name FROM steps WHERE previous_sync_id IS NOT NULL)
WHERE list_contains(names, column_name) != list_contains(old_names, column_name)
