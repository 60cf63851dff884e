-- Every enrollment event of the archive's users, with its fields kept together.
SELECT userid, planownerid, recordkeeperid, datenum, event.*
FROM (SELECT userid, planownerid, recordkeeperid, datenum, unnest(enrollmentdata.enrollmentevents) AS event
      FROM user_profiles)
WHERE event IS NOT NULL
