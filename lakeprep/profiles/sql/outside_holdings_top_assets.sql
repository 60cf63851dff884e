WITH last_rows AS (
    SELECT * FROM user_profiles QUALIFY datenum = max(datenum) OVER (PARTITION BY userid, planownerid, recordkeeperid)
), held AS (
    SELECT userid, planownerid, recordkeeperid, holding.assetid, max(holding.marketvalue) AS worth
    FROM (SELECT *, unnest(stoplightdata.outsideaccountholdings) AS holding FROM last_rows)
    WHERE holding.assetid IS NOT NULL GROUP BY ALL
)
SELECT recordkeeperid, CAST(row_number() OVER (PARTITION BY recordkeeperid ORDER BY count(*) DESC, assetid) AS INT) AS place,
       assetid, count(*) AS holder_count, sum(worth) AS total_value
FROM held GROUP BY recordkeeperid, assetid
QUALIFY place <= 20
