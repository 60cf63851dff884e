WITH enrolled AS (
    SELECT datenum, userid, planownerid, recordkeeperid, max(enrollmentreason) AS reason, max(enrollmentchannel) AS channel
    FROM (SELECT * FROM user_events WHERE servicetier = 'ma'
          QUALIFY rank() OVER (PARTITION BY datenum, userid, planownerid, recordkeeperid
                               ORDER BY lastservicetierchange DESC NULLS LAST) = 1)
    GROUP BY ALL
), paid AS (
    SELECT datenum, userid, planownerid, recordkeeperid, TRUE AS has_income, sum(account.payoutamount) AS payout
    FROM (SELECT datenum, userid, planownerid, recordkeeperid, unnest(map_values(accounts)) AS account FROM profiles)
    WHERE account.investmentobjective = 'I' GROUP BY ALL
)
SELECT DISTINCT datenum,
       userid AS userId,
       recordkeeperid AS recordKeeperId,
       planownerid AS planOwnerId,
       reason AS enrollmentReason,
       channel AS enrollmentChannel,
       coalesce(len(personalizationdata), 0) = 0 AS personalizationlistempty,
       coalesce(len(stoplightdata.outsideaccountholdings), 0) = 0 AS outsideaccountholdingslistempty,
       age AS age,
       salary AS salary,
       userstatus AS userStatus,
       lastrkclickthroughdate AS lastRkClickThroughDate,
       retirementage AS retirementAge,
       has_income IS NOT NULL AS investmentobjectiveiexists,
       payout AS sumpayoutamount,
       servicetier AS serviceTier,
       initcontribpct AS initContribPct,
       initsalary AS initSalary,
       increasedsavings AS increasedSavings,
       stoplightdata.initialinvestmentstoplight AS initialInvestmentStoplight,
       stoplightdata.initialsavingsstoplight AS initialSavingsStoplight,
       stoplightdata.initialretirementincomestoplight AS initialRetirementIncomeStoplight,
       stoplightdata.initialcompanystockstoplight AS initialCompanyStockStoplight,
       stoplightdata.registrationinvestmentstoplight AS registrationInvestmentStoplight,
       stoplightdata.registrationsavingsstoplight AS registrationSavingsStoplight,
       stoplightdata.registrationretirementincomestoplight AS registrationRetirementIncomeStoplight,
       stoplightdata.investmentstoplight AS investmentStoplight,
       stoplightdata.savingsstoplight AS savingsStoplight,
       stoplightdata.retirementincomestoplight AS retirementIncomeStoplight,
       stoplightdata.riskstoplight AS riskStoplight,
       stoplightdata.diversificationstoplight AS diversificationStoplight,
       stoplightdata.companystockstoplight AS companyStockStoplight,
       stoplightdata.tdfstoplight AS tdfStoplight,
       savings AS savings,
       currentriskvalue AS currentRiskValue,
       currentexpectedreturn AS currentExpectedReturn,
       marketsigma AS marketSigma,
       stoplightdata.companystockstoplightdata.unrestrictedcompanystockpercent AS unrestrictedCompanyStockPercent,
       totallcfallocationpct AS totalLcfAllocationPct,
       lastupdated AS json_lastUpdated,
       stoplightdata.lastupdated AS stoplightDatalastUpdated,
       stoplightdata.stoplightlastupdated AS stoplightDatastoplightLastUpdated
FROM profiles
LEFT JOIN enrolled USING (datenum, userid, planownerid, recordkeeperid)
LEFT JOIN paid USING (datenum, userid, planownerid, recordkeeperid)
