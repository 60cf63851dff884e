WITH states AS (
    SELECT userid, planownerid, recordkeeperid, datenum, servicetier, userstatus FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY userid, planownerid, recordkeeperid, datenum
                               ORDER BY lastupdated DESC, servicetier DESC, userstatus DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY userid, planownerid, recordkeeperid ORDER BY datenum)
            - row_number() OVER (PARTITION BY userid, planownerid, recordkeeperid, servicetier, userstatus ORDER BY datenum) AS island
    FROM states
), periods AS (
    SELECT * EXCLUDE (datenum), min(datenum) AS valid_from, count(*) AS delivery_count FROM islands GROUP BY ALL
)
SELECT userid, planownerid, recordkeeperid, CAST(row_number() OVER in_order AS INT) AS version_no, servicetier, userstatus,
       valid_from, lead(valid_from) OVER in_order AS valid_to, delivery_count
FROM periods
WINDOW in_order AS (PARTITION BY userid, planownerid, recordkeeperid ORDER BY valid_from)
