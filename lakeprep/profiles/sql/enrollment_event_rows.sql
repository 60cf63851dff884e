SELECT userid, planownerid, recordkeeperid, lastservicetierchange, servicetier, enrollmentchannel, enrollmentreason,
       min(datenum) AS first_datenum, max(datenum) AS last_datenum, count(*) AS times_seen
FROM user_events GROUP BY ALL
