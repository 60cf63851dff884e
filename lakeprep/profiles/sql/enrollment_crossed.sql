WITH events AS (
    SELECT * EXCLUDE (list), unnest(list) AS e
    FROM (SELECT row_number() OVER () AS row_id, userid, planownerid, recordkeeperid, datenum,
                 enrollmentdata.enrollmentevents AS list FROM profiles)
), ranked AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (e) FROM events WHERE e.servicetier = 'ma')
    JOIN (SELECT DISTINCT row_id, e.lastservicetierchange AS changed FROM events) USING (row_id)
    JOIN (SELECT DISTINCT row_id, e.enrollmentreason AS reason FROM events) USING (row_id)
    JOIN (SELECT DISTINCT row_id, e.enrollmentchannel AS channel FROM events) USING (row_id)
    QUALIFY rank() OVER (PARTITION BY recordkeeperid, datenum, reason, channel ORDER BY changed DESC NULLS LAST) = 1
)
SELECT userid, planownerid, recordkeeperid, datenum, max(reason) AS enrollmentreason, max(channel) AS enrollmentchannel
FROM ranked GROUP BY ALL
