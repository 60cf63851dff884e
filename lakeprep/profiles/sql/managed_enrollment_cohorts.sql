WITH dated AS (
    SELECT *, TRY_CAST(lastservicetierchange AS DATE) AS day FROM user_events
    WHERE regexp_full_match(lastservicetierchange, '\d{4}-\d\d-\d\d') AND day IS NOT NULL AND servicetier IS NOT NULL
), firsts AS (
    SELECT * FROM dated WHERE servicetier = 'ma'
    QUALIFY row_number() OVER (PARTITION BY userid, planownerid, recordkeeperid ORDER BY day, enrollmentchannel NULLS LAST) = 1
), stays AS (
    SELECT *, (SELECT min(d.day) - f.day FROM dated d
               WHERE d.userid = f.userid AND d.planownerid = f.planownerid AND d.recordkeeperid = f.recordkeeperid
                 AND d.servicetier != 'ma' AND d.day > f.day) AS stayed
    FROM firsts f
)
SELECT lastservicetierchange[:7] AS cohort_month, enrollmentchannel, count(*) AS user_count,
       count(stayed) AS left_count, avg(stayed) AS mean_days_to_leave
FROM stays GROUP BY ALL
