SELECT userid, planownerid, recordkeeperid, lastupdated, servicetier, salary, savings, count(*) OVER same_user AS record_count
FROM delivered_profiles
WHERE userid || planownerid || recordkeeperid IS NOT NULL
WINDOW same_user AS (PARTITION BY userid, planownerid, recordkeeperid)
QUALIFY row_number() OVER (same_user ORDER BY lastupdated DESC, servicetier DESC, salary DESC, savings DESC) = 1
