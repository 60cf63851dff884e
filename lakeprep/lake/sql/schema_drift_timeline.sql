WITH files AS (
    SELECT DISTINCT object_key, folder.root AS table_root, split_part(folder.name, '=', 2) AS day
    FROM (SELECT *, regexp_extract(object_key, '^((?:[^/]*/)*?)(datenum=\d{8}|date=\d{4}-\d\d-\d\d)/', ['root', 'name']) AS folder
          FROM lake_records)
    WHERE is_data AND folder.name != ''
), found AS (
    SELECT table_root, day, column_name, list_sort(list_distinct(list(value_type))) AS types
    FROM files JOIN lake_fields USING (object_key) GROUP BY ALL
), steps AS (
    SELECT table_root, day AS partition_value, lag(day) OVER (PARTITION BY table_root ORDER BY day) AS day_before
    FROM (SELECT DISTINCT table_root, day FROM files) QUALIFY day_before IS NOT NULL
), sides AS (
    SELECT *, CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['bigint', 'double'] THEN 'double' ELSE 'string' END AS merged
    FROM steps JOIN found USING (table_root)
)
SELECT table_root, partition_value, column_name,
       CASE WHEN a.merged IS NULL THEN 'appeared' WHEN b.merged IS NULL THEN 'vanished' ELSE 'retyped' END AS change_kind,
       a.merged AS old_type, b.merged AS new_type
FROM (SELECT * FROM sides WHERE day = day_before) a
FULL JOIN (SELECT * FROM sides WHERE day = partition_value) b USING (table_root, partition_value, column_name)
WHERE a.merged IS DISTINCT FROM b.merged
