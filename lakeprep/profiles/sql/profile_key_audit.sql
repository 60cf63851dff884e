WITH users AS (
    SELECT recordkeeperid, datenum, userid, planownerid, count(*) AS n,
           count(DISTINCT (servicetier, salary, initcontribpct)) AS states
    FROM user_profiles GROUP BY ALL
), runs AS (
    SELECT recordkeeperid, datenum, count(*) AS row_count,
           count(*) FILTER (userid || planownerid || recordkeeperid IS NULL) AS null_key_rows
    FROM profiles GROUP BY ALL
)
SELECT runs.*, count(n) AS user_count, count(*) FILTER (n > 1) AS repeated_users,
       count(*) FILTER (states > 1) AS conflicting_users, coalesce(max(n), 0) AS max_rows_per_user
FROM runs LEFT JOIN users USING (recordkeeperid, datenum)
GROUP BY ALL
