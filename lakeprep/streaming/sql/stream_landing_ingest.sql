SELECT keeper, plan_owner, datenum, count(*) AS file_count, CAST(sum(records) AS BIGINT) AS record_count,
       CAST(sum(len(lines) - records) AS BIGINT) AS rejected_count
FROM (SELECT *, len([line FOR line IN lines IF json_type(TRY_CAST(line AS JSON)) = 'OBJECT']) AS records FROM landed_files)
WHERE NOT ends_with(object_key, '/')
GROUP BY ALL
