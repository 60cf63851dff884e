WITH files AS (
    SELECT *, CASE folder.name WHEN 'date' THEN strftime(try_strptime(folder.day, '%Y-%m-%d'), '%Y-%m-%d')
                               ELSE strftime(try_strptime(folder.day, '%Y%m%d'), '%Y%m%d') END AS respelled
    FROM (SELECT *, regexp_extract(object_key, '^(|.*?/)(datenum|date)=([^/]*)/', ['root', 'name', 'day']) AS folder
          FROM lake_objects)
    WHERE NOT regexp_matches(object_key, '/(_MANIFEST)?$')
)
SELECT object_key, folder.root AS table_root,
       CASE WHEN starts_with(object_key, 'heap//') THEN 'no_application' ELSE 'bad_date' END AS problem, size_bytes
FROM files
WHERE folder.name != '' AND (starts_with(object_key, 'heap//') OR respelled IS DISTINCT FROM folder.day)
UNION ALL
SELECT object_key, max(root), 'no_partition', size_bytes
FROM files JOIN (SELECT DISTINCT folder.root AS root FROM files WHERE folder.root != '') ON starts_with(object_key, root)
WHERE folder.name = ''
GROUP BY object_key, size_bytes
