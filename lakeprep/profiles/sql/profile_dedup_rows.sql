SELECT userid, planownerid, recordkeeperid, datenum, lastupdated, salary, copies
FROM (SELECT *, count(*) AS copies
      FROM (SELECT * REPLACE (list_sort(map_entries(accounts)) AS accounts) FROM profiles)
      GROUP BY ALL)
