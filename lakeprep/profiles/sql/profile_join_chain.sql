WITH pieces AS (
    SELECT userid, planownerid, recordkeeperid, datenum, servicetier, salary, initcontribpct,
           stoplightdata.companystockstoplightdata.unrestrictedcompanystockpercent AS company_stock_pct,
           coalesce(len(stoplightdata.outsideaccountholdings), 0) = 0 AS holdings_empty
    FROM profiles
)
SELECT DISTINCT userid, planownerid, recordkeeperid, datenum, a.servicetier, a.salary, b.initcontribpct,
       c.company_stock_pct, d.holdings_empty
FROM pieces a
LEFT JOIN pieces b USING (userid, planownerid, recordkeeperid, datenum)
LEFT JOIN pieces c USING (userid, planownerid, recordkeeperid, datenum)
LEFT JOIN pieces d USING (userid, planownerid, recordkeeperid, datenum)
