WITH users AS (
    SELECT * FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY userid, planownerid, recordkeeperid
                               ORDER BY datenum DESC, lastupdated DESC, servicetier DESC, savings DESC, salary DESC) = 1
)
SELECT CASE WHEN recordkeeperid IS NULL THEN 'all' WHEN planownerid IS NULL THEN 'keeper' ELSE 'owner' END AS row_level,
       recordkeeperid, planownerid, count(*) AS user_count, count(*) FILTER (servicetier = 'ma') AS managed_users,
       sum(savings) AS total_savings, avg(salary) AS mean_salary
FROM users GROUP BY ROLLUP (recordkeeperid, planownerid)
