WITH rated AS (
    SELECT datenum, userid, planownerid, recordkeeperid, coalesce(servicetier = 'ma', FALSE) AS is_managed,
           unnest(['investment', 'savings', 'retirementincome', 'companystock']) AS topic,
           lower(trim(unnest([stoplightdata.initialinvestmentstoplight, stoplightdata.initialsavingsstoplight,
                              stoplightdata.initialretirementincomestoplight, stoplightdata.initialcompanystockstoplight]), ' ')) AS was,
           lower(trim(unnest([stoplightdata.investmentstoplight, stoplightdata.savingsstoplight,
                              stoplightdata.retirementincomestoplight, stoplightdata.companystockstoplight]), ' ')) AS is_now
    FROM user_profiles
), counted AS (
    SELECT datenum, topic, is_managed,
           CASE WHEN was IN ('green', 'yellow', 'red') THEN was ELSE 'unknown' END AS initial_rating,
           CASE WHEN is_now IN ('green', 'yellow', 'red') THEN is_now ELSE 'unknown' END AS current_rating,
           count(DISTINCT (userid, planownerid, recordkeeperid)) AS user_count
    FROM rated GROUP BY ALL
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY datenum, topic, is_managed, initial_rating) AS user_share
FROM counted
