SELECT object_key, line_no, keeper, datenum, userid, planownerid, recordkeeperid, age, salary, initcontribpct,
       CAST(len(enrollmentdata.enrollmentevents) AS INT) AS event_count,
       CAST(len(stoplightdata.outsideaccountholdings) AS INT) AS holding_count,
       CASE WHEN json_type(doc, '$.accounts') = 'OBJECT' THEN CAST(len(account_list) AS INT) END AS account_count
FROM delivered_profiles
WHERE keeper IS NOT NULL
