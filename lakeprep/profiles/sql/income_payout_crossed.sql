WITH held AS (SELECT userid, planownerid, recordkeeperid, datenum, map_values(accounts) AS list FROM profiles)
SELECT userid, planownerid, recordkeeperid, datenum,
       count(*) FILTER (p.place = 1) AS income_accounts, sum(p.account.payoutamount) AS sumpayoutamount
FROM held, unnest(list) AS o(account), unnest(list) WITH ORDINALITY AS p(account, place)
WHERE o.account.investmentobjective = 'I'
GROUP BY ALL
