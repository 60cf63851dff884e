WITH lines AS (
    SELECT userid, planownerid, recordkeeperid, account_list, enrollmentdata.enrollmentevents AS events
    FROM delivered_profiles
    WHERE keeper = 'RK01' AND datenum = '20191209' AND starts_with(plan_owner, 'al')
), ranked AS (
    SELECT userid, planownerid, recordkeeperid, r.e.enrollmentreason AS reason, c.e.enrollmentchannel AS channel
    FROM (SELECT *, list_max([e.lastservicetierchange FOR e IN events]) AS changed
          FROM lines WHERE list_contains([e.servicetier FOR e IN events], 'ma')),
         unnest(events) AS r(e), unnest(events) AS c(e)
    QUALIFY rank() OVER (PARTITION BY reason, channel ORDER BY changed DESC NULLS LAST) = 1
), enrolled AS (
    SELECT userid, planownerid, recordkeeperid, max(reason) AS reason, max(channel) AS channel FROM ranked GROUP BY ALL
), paid AS (
    SELECT userid, planownerid, recordkeeperid, TRUE AS has_income, sum(p.a.payoutamount) AS payout
    FROM lines, unnest(account_list) AS o(a), unnest(account_list) AS p(a)
    WHERE o.a.investmentobjective = 'I' GROUP BY ALL
)
SELECT DISTINCT 'raw/20191210/rni/rni_user/RK01_20191210.csv' AS extract_key,
       userid AS userId, recordkeeperid AS recordKeeperId, planownerid AS planOwnerId,
       reason AS enrollmentReason, channel AS enrollmentChannel,
       has_income IS NOT NULL AS investmentobjectiveiexists, payout AS sumpayoutamount
FROM lines
LEFT JOIN enrolled USING (userid, planownerid, recordkeeperid)
LEFT JOIN paid USING (userid, planownerid, recordkeeperid)
WHERE userid IS NOT NULL AND planownerid IS NOT NULL AND recordkeeperid IS NOT NULL
