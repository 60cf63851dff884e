-- The landed objects in a plan owner's folder, with their own day and their lines.
SELECT *, split_part(object_key, '/', 2) AS keeper, split_part(object_key, '/', 3) AS plan_owner,
       regexp_replace(object_key, '^rni/[^/]+/[^/]+/', '') AS tail,
       strftime(CAST(last_modified AS DATE) - 1, '%Y%m%d') AS datenum,
       CASE WHEN body = '' THEN [] ELSE string_split(regexp_replace(body, '\n$', ''), chr(10)) END AS lines
FROM landing_files
WHERE regexp_matches(object_key, '^rni/[^/]+/[^/]+/')
