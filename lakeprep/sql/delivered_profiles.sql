-- The delivered lines that hold a JSON object, typed like the archive.
WITH parsed AS (
    SELECT object_key, line_no, TRY_CAST(body AS JSON) AS doc,
           regexp_extract(object_key, '^rni/recordkeeperid=([^/]+)/planownerid=([^/]+)/datenum=([^/]+)/[^/]+$',
                          ['keeper', 'owner', 'day']) AS folder
    FROM profile_lines
), scalars AS (
    SELECT *,
           map_from_entries([(k, doc ->> k) FOR k IN list_distinct(json_keys(doc))
                             IF json_type(doc -> k) = 'VARCHAR']) AS texts,
           map_from_entries([(k, TRY_CAST(doc ->> k AS DOUBLE)) FOR k IN list_distinct(json_keys(doc))
                             IF json_type(doc -> k) IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) AS numbers,
           map_from_entries([(k, TRY_CAST(doc ->> k AS INT)) FOR k IN list_distinct(json_keys(doc))
                             IF json_type(doc -> k) IN ('BIGINT', 'UBIGINT')]) AS integers
    FROM parsed
    WHERE json_type(doc) = 'OBJECT'
)
SELECT object_key, line_no, doc,
       nullif(folder.keeper, '') AS keeper, nullif(folder.owner, '') AS plan_owner, nullif(folder.day, '') AS datenum,
       texts['userId'] AS userid, texts['recordKeeperId'] AS recordkeeperid, texts['planOwnerId'] AS planownerid,
       texts['serviceTier'] AS servicetier, texts['userStatus'] AS userstatus, texts['lastUpdated'] AS lastupdated,
       texts['lastRkClickThroughDate'] AS lastrkclickthroughdate,
       integers['age'] AS age, integers['retirementAge'] AS retirementage,
       numbers['salary'] AS salary, numbers['initSalary'] AS initsalary, numbers['savings'] AS savings,
       numbers['increasedSavings'] AS increasedsavings, numbers['currentRiskValue'] AS currentriskvalue,
       numbers['currentExpectedReturn'] AS currentexpectedreturn, numbers['marketSigma'] AS marketsigma,
       numbers['totalLcfAllocationPct'] AS totallcfallocationpct,
       CASE WHEN json_type(doc, '$.initContribPct.double') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(doc ->> '$.initContribPct.double' AS DOUBLE)
            ELSE numbers['initContribPct'] END AS initcontribpct,
       from_json(doc -> 'personalizationData', '["VARCHAR"]') AS personalizationdata,
       from_json(doc -> 'stoplightData', '{
           "investmentStoplight": "VARCHAR", "savingsStoplight": "VARCHAR", "retirementIncomeStoplight": "VARCHAR",
           "companyStockStoplight": "VARCHAR", "riskStoplight": "VARCHAR", "diversificationStoplight": "VARCHAR",
           "tdfStoplight": "VARCHAR", "initialInvestmentStoplight": "VARCHAR", "initialSavingsStoplight": "VARCHAR",
           "initialRetirementIncomeStoplight": "VARCHAR", "initialCompanyStockStoplight": "VARCHAR",
           "registrationInvestmentStoplight": "VARCHAR", "registrationSavingsStoplight": "VARCHAR",
           "registrationRetirementIncomeStoplight": "VARCHAR", "lastUpdated": "VARCHAR",
           "stoplightLastUpdated": "VARCHAR", "outsideAccountHoldings": [{"assetId": "VARCHAR"}],
           "companyStockStoplightData": {"unrestrictedCompanyStockPercent": "DOUBLE"}}') AS stoplightdata,
       from_json(doc -> 'enrollmentData', '{"enrollmentEvents": [{
           "lastServiceTierChange": "VARCHAR", "serviceTier": "VARCHAR",
           "enrollmentChannel": "VARCHAR", "enrollmentReason": "VARCHAR"}]}') AS enrollmentdata,
       [from_json(account, '{"investmentObjective": "VARCHAR", "payoutAmount": "DOUBLE"}')
        FOR account IN json_extract(doc, '$.accounts.*')] AS account_list
FROM scalars
