WITH records AS (
    SELECT keeper, datenum, json_extract_string(doc, ['$.userId', '$.planOwnerId', '$.recordKeeperId']) AS ids,
           len([o FOR o IN json_extract_string(doc, '$.accounts.*.investmentObjective') IF o = 'I']) AS income,
           list_sum(TRY_CAST(json_extract_string(doc, '$.accounts.*.payoutAmount') AS DOUBLE[])) AS payouts
    FROM (SELECT keeper, datenum, TRY_CAST(unnest(lines) AS JSON) AS doc FROM landed_files WHERE tail != '')
    WHERE json_type(doc) = 'OBJECT'
)
SELECT keeper, datenum, keeper || '_' || datenum || '.csv' AS extract_name, count(*) AS record_count,
       count(DISTINCT ids) FILTER (list_count(ids) = 3) AS user_count,
       count(DISTINCT ids) FILTER (list_count(ids) = 3 AND income > 0) AS income_users,
       coalesce(sum(income * payouts) FILTER (list_count(ids) = 3), 0) AS payout_total
FROM records GROUP BY keeper, datenum
