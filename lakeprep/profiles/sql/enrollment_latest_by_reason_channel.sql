SELECT *, count(*) OVER (PARTITION BY enrollmentreason, enrollmentchannel) AS tied_users
FROM (SELECT DISTINCT enrollmentreason, enrollmentchannel, userid, planownerid, recordkeeperid, lastservicetierchange
      FROM user_events WHERE servicetier = 'ma'
      QUALIFY rank() OVER (PARTITION BY enrollmentreason, enrollmentchannel ORDER BY lastservicetierchange DESC NULLS LAST) = 1)
