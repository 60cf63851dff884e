SELECT userid, planownerid, recordkeeperid, datenum, lastservicetierchange,
       max(enrollmentreason) AS enrollmentreason, max(enrollmentchannel) AS enrollmentchannel
FROM (SELECT * FROM user_events WHERE servicetier = 'ma'
      QUALIFY rank() OVER (PARTITION BY userid, planownerid, recordkeeperid, datenum
                           ORDER BY lastservicetierchange DESC NULLS LAST) = 1)
GROUP BY ALL
