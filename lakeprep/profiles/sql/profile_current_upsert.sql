WITH candidates AS (
    SELECT userid, planownerid, recordkeeperid, lastupdated, datenum, servicetier, userstatus, salary, savings, TRUE AS archived
    FROM profiles
    UNION ALL
    SELECT userid, planownerid, recordkeeperid, lastupdated, datenum, servicetier, userstatus, salary, savings, FALSE
    FROM delivered_profiles
)
SELECT * EXCLUDE (archived),
       CASE WHEN archived THEN 'kept' WHEN bool_or(archived) OVER same_user THEN 'updated' ELSE 'inserted' END AS merge_action
FROM candidates
WHERE userid || planownerid || recordkeeperid IS NOT NULL
WINDOW same_user AS (PARTITION BY userid, planownerid, recordkeeperid)
QUALIFY row_number() OVER (same_user ORDER BY lastupdated DESC, datenum DESC, servicetier DESC, userstatus DESC,
                                              salary DESC, savings DESC, archived DESC) = 1
