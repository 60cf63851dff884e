WITH runs AS (
    SELECT DISTINCT split_part(object_key, '/', 2)[16:] AS keeper, split_part(object_key, '/', 4)[9:] AS datenum,
           'raw/' || datenum || '/rni/rni_user/' || keeper || '_' || datenum || '.csv' AS extract_key
    FROM profile_lines
    WHERE regexp_matches(object_key, '^rni/recordkeeperid=[^/]+/planownerid=[^/]+/datenum=[^/]+/[^/]+$')
), counts AS (
    SELECT keeper, datenum, count(*) AS records,
           count(DISTINCT (userid, planownerid, recordkeeperid))
               FILTER (userid || planownerid || recordkeeperid IS NOT NULL) AS users
    FROM delivered_profiles GROUP BY ALL
)
SELECT keeper, datenum, extract_key,
       CASE WHEN size_bytes > 0 THEN 'keep' WHEN size_bytes IS NULL THEN 'write' ELSE 'rewrite' END AS action,
       CASE WHEN action != 'keep' THEN coalesce(records, 0) END AS record_count,
       CASE WHEN action != 'keep' THEN coalesce(users, 0) END AS user_count
FROM runs
LEFT JOIN lake_objects ON object_key = extract_key
LEFT JOIN counts USING (keeper, datenum)
