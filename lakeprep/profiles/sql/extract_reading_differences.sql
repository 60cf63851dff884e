WITH users AS (
    SELECT recordkeeperid, datenum, cp.income_accounts, cp.sumpayoutamount AS crossed, pp.sumpayoutamount AS paired,
           ce.enrollmentreason IS NULL AND ce.enrollmentchannel IS NULL AS is_blank,
           ce.enrollmentreason IS DISTINCT FROM pe.enrollmentreason
               OR ce.enrollmentchannel IS DISTINCT FROM pe.enrollmentchannel AS differs
    FROM (SELECT DISTINCT userid, planownerid, recordkeeperid, datenum FROM user_profiles)
    LEFT JOIN enrollment_crossed ce USING (userid, planownerid, recordkeeperid, datenum)
    LEFT JOIN enrollment_paired pe USING (userid, planownerid, recordkeeperid, datenum)
    LEFT JOIN income_payout_crossed cp USING (userid, planownerid, recordkeeperid, datenum)
    LEFT JOIN income_payout_paired pp USING (userid, planownerid, recordkeeperid, datenum)
)
SELECT recordkeeperid, datenum, count(*) AS user_count,
       count(*) FILTER (differs AND is_blank) AS blank_enrollments,
       count(*) FILTER (differs AND NOT is_blank) AS other_enrollments,
       count(income_accounts) AS income_users,
       count(*) FILTER (abs(coalesce(crossed, 0) - coalesce(paired, 0)) > 0.005) AS other_payouts,
       sum(crossed) AS crossed_payout, sum(paired) AS paired_payout
FROM users GROUP BY ALL
