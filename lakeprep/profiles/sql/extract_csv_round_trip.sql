SELECT userid, planownerid, recordkeeperid, datenum, userstatus, stoplightdata.investmentstoplight, age, salary,
       coalesce(len(personalizationdata), 0) = 0 AS personalizationlistempty
FROM profiles
