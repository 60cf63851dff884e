SELECT userid, planownerid, recordkeeperid, datenum, count(*) AS income_accounts, sum(account.payoutamount) AS sumpayoutamount
FROM (SELECT userid, planownerid, recordkeeperid, datenum, unnest(map_values(accounts)) AS account FROM user_profiles)
WHERE account.investmentobjective = 'I'
GROUP BY ALL
