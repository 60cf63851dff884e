WITH states AS (
    SELECT userid, planownerid, recordkeeperid, datenum AS day, servicetier, salary FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY userid, planownerid, recordkeeperid, datenum
                               ORDER BY lastupdated DESC, servicetier DESC, salary DESC) = 1
), steps AS (
    SELECT planownerid, recordkeeperid, day AS datenum,
           lag(day) OVER (PARTITION BY planownerid, recordkeeperid ORDER BY day) AS previous_datenum
    FROM (SELECT DISTINCT planownerid, recordkeeperid, day FROM states)
    QUALIFY previous_datenum IS NOT NULL
), sides AS (SELECT * FROM steps JOIN states USING (planownerid, recordkeeperid))
SELECT userid, planownerid, recordkeeperid, datenum, previous_datenum,
       CASE WHEN a.day IS NULL THEN 'joined' WHEN b.day IS NULL THEN 'left'
            WHEN a.servicetier IS DISTINCT FROM b.servicetier OR a.salary IS DISTINCT FROM b.salary THEN 'changed' END AS change_kind,
       a.servicetier AS old_servicetier, b.servicetier AS new_servicetier, a.salary AS old_salary, b.salary AS new_salary
FROM (SELECT * FROM sides WHERE day = previous_datenum) a
FULL JOIN (SELECT * FROM sides WHERE day = datenum) b USING (userid, planownerid, recordkeeperid, datenum, previous_datenum)
WHERE change_kind IS NOT NULL
