WITH fields AS (
    SELECT sync_id, table_name, unnest(list_distinct(json_keys(doc))) AS column_name FROM table_lines WHERE is_data
)
SELECT application, table_name, column_name, count(DISTINCT sync_id) AS sync_count, count(*) AS record_count,
       min(datenum) AS first_datenum, max(datenum) AS last_datenum
FROM fields JOIN classified_syncs USING (sync_id)
WHERE application IS NOT NULL
  AND NOT coalesce(list_contains([e.columns FOR e IN entries IF e.name = table_name][1], column_name), FALSE)
GROUP BY ALL
