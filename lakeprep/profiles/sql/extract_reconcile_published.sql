WITH named AS (
    SELECT * FROM unnest([
        'userId', 'recordKeeperId', 'planOwnerId', 'enrollmentReason', 'enrollmentChannel',
        'personalizationlistempty', 'outsideaccountholdingslistempty', 'age', 'salary', 'userStatus',
        'lastRkClickThroughDate', 'retirementAge', 'investmentobjectiveiexists', 'sumpayoutamount', 'serviceTier',
        'initContribPct', 'initSalary', 'increasedSavings', 'initialInvestmentStoplight', 'initialSavingsStoplight',
        'initialRetirementIncomeStoplight', 'initialCompanyStockStoplight', 'registrationInvestmentStoplight',
        'registrationSavingsStoplight', 'registrationRetirementIncomeStoplight', 'investmentStoplight',
        'savingsStoplight', 'retirementIncomeStoplight', 'riskStoplight', 'diversificationStoplight',
        'companyStockStoplight', 'tdfStoplight', 'savings', 'currentRiskValue', 'currentExpectedReturn',
        'marketSigma', 'unrestrictedCompanyStockPercent', 'totalLcfAllocationPct', 'json_lastUpdated',
        'stoplightDatalastUpdated', 'stoplightDatastoplightLastUpdated'
    ]) WITH ORDINALITY AS listed(name, place)
), texts AS (
    SELECT row_number() OVER () AS row_id, * FROM (
        SELECT datenum, fields, TRUE AS is_published FROM published_lines WHERE len(fields) = 41 AND fields[1] != 'userId'
        UNION ALL
        SELECT datenum, list_value(*COLUMNS(* EXCLUDE (datenum))), FALSE
        FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM extract_rebuild_original))
), cells AS (
    SELECT row_id, datenum, is_published, place, name, nullif(fields[place], '') AS cell,
           IF(regexp_full_match(cell, '[-+0-9.eE]+'), TRY_CAST(cell AS DOUBLE), NULL) AS number,
           CASE WHEN name = 'sumpayoutamount' THEN CAST(round(CAST(CAST(number AS VARCHAR) AS DECIMAL(38, 18)), 2) AS VARCHAR)
                WHEN name IN (
                    'age', 'salary', 'retirementAge', 'initContribPct', 'initSalary', 'increasedSavings', 'savings',
                    'currentRiskValue', 'currentExpectedReturn', 'marketSigma', 'unrestrictedCompanyStockPercent',
                    'totalLcfAllocationPct'
                ) THEN CAST(number + 0 AS VARCHAR)
                WHEN name LIKE '%listempty' OR name LIKE '%exists' THEN IF(lower(cell) IN ('true', 'false'), lower(cell), NULL)
                ELSE cell END AS value
    FROM texts, named
), sided AS (
    SELECT datenum, row[1] AS userId, row[2] AS recordKeeperId, row[3] AS planOwnerId, row,
           bool_or(is_published) AS published, bool_or(NOT is_published) AS recomputed
    FROM (SELECT row_id, datenum, is_published, list(value ORDER BY place) AS row FROM cells GROUP BY ALL)
    GROUP BY ALL
), users AS (
    SELECT datenum, userId, recordKeeperId, planOwnerId, count(*) FILTER (published) AS published_rows,
           count(*) FILTER (recomputed) AS recomputed_rows, count(*) FILTER (published AND recomputed) AS matched_rows,
           CASE WHEN recomputed_rows = 0 THEN 'only_published' WHEN published_rows = 0 THEN 'only_recomputed'
                WHEN matched_rows = count(*) THEN 'same' ELSE 'differs' END AS verdict,
           list(row) FILTER (published) AS old_rows, list(row) FILTER (recomputed) AS new_rows
    FROM sided GROUP BY datenum, userId, recordKeeperId, planOwnerId
)
SELECT * EXCLUDE (old_rows, new_rows, names),
       CASE WHEN verdict = 'differs' THEN coalesce(array_to_string([
           names[n] FOR n IN range(1, 42)
           IF list_sort(list_distinct([coalesce(r[n], '') FOR r IN old_rows]))
              != list_sort(list_distinct([coalesce(r[n], '') FOR r IN new_rows]))], ','), '') END AS differing_columns
FROM users, (SELECT list(name ORDER BY place) AS names FROM named)
