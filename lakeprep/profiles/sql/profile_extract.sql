WITH lines AS (SELECT *, enrollmentdata.enrollmentevents AS events FROM delivered_profiles WHERE keeper IS NOT NULL),
ranked AS (
    SELECT keeper, datenum, userid, planownerid, recordkeeperid, r.e.enrollmentreason AS reason, c.e.enrollmentchannel AS channel
    FROM (SELECT keeper, datenum, userid, planownerid, recordkeeperid, events,
                 list_max([e.lastservicetierchange FOR e IN events]) AS changed
          FROM lines WHERE list_contains([e.servicetier FOR e IN events], 'ma')),
         unnest(events) AS r(e), unnest(events) AS c(e)
    QUALIFY rank() OVER (PARTITION BY keeper, datenum, reason, channel ORDER BY changed DESC NULLS LAST) = 1
), enrolled AS (
    SELECT keeper, datenum, userid, planownerid, recordkeeperid, max(reason) AS reason, max(channel) AS channel
    FROM ranked GROUP BY ALL
), paid AS (
    SELECT keeper, datenum, userid, planownerid, recordkeeperid, TRUE AS has_income, sum(p.a.payoutamount) AS payout
    FROM lines, unnest(account_list) AS o(a), unnest(account_list) AS p(a)
    WHERE o.a.investmentobjective = 'I' GROUP BY ALL
)
SELECT DISTINCT keeper || '_' || datenum || '.csv' AS extract_name,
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
FROM lines
LEFT JOIN enrolled USING (keeper, datenum, userid, planownerid, recordkeeperid)
LEFT JOIN paid USING (keeper, datenum, userid, planownerid, recordkeeperid)
