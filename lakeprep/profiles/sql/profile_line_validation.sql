WITH classes AS (
    SELECT object_key, CASE
        WHEN regexp_matches(body, '^[ \t\r]*$') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN '' IN (coalesce(userid, ''), coalesce(planownerid, ''), coalesce(recordkeeperid, '')) THEN 'no_key'
        WHEN list_has_any(json_type(doc, ['$.age', '$.retirementAge', '$.salary', '$.initSalary', '$.savings']),
                          ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'ill_typed'
        WHEN json_type(doc, '$.initContribPct') != 'NULL' AND initcontribpct IS NULL THEN 'ill_typed'
        ELSE 'valid' END AS class
    FROM profile_lines LEFT JOIN delivered_profiles USING (object_key, line_no)
)
SELECT object_key, count(*) AS line_count, count(*) FILTER (class = 'blank') AS blank_count,
       count(*) FILTER (class = 'malformed') AS malformed_count, count(*) FILTER (class = 'no_key') AS no_key_count,
       count(*) FILTER (class = 'ill_typed') AS ill_typed_count, count(*) FILTER (class = 'valid') AS valid_count
FROM classes GROUP BY ALL
