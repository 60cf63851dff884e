WITH counts AS (
    SELECT recordkeeperid, planownerid, datenum, count(DISTINCT userid) AS users FROM user_profiles GROUP BY ALL
), plans AS (
    SELECT recordkeeperid, planownerid, min(datenum) AS first_day, median(users) AS usual_users FROM counts GROUP BY ALL
)
SELECT recordkeeperid, planownerid, datenum, coalesce(users, 0) AS user_count, usual_users,
       CASE WHEN users IS NULL THEN 'missing' ELSE 'short' END AS problem
FROM plans
JOIN (SELECT DISTINCT recordkeeperid, datenum FROM counts) USING (recordkeeperid)
LEFT JOIN counts USING (recordkeeperid, planownerid, datenum)
WHERE datenum >= first_day AND 2 * user_count < usual_users
