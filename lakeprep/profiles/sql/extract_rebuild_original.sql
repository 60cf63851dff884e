SELECT DISTINCT datenum,
       a.userid AS userId,
       a.recordkeeperid AS recordKeeperId,
       a.planownerid AS planOwnerId,
       enrollmentreason AS enrollmentReason,
       enrollmentchannel AS enrollmentChannel,
       coalesce(len(a.personalizationdata), 0) = 0 AS personalizationlistempty,
       IF(d.userid IS NOT NULL, coalesce(len(d.stoplightdata.outsideaccountholdings), 0) = 0, NULL) AS outsideaccountholdingslistempty,
       a.age AS age,
       a.salary AS salary,
       a.userstatus AS userStatus,
       a.lastrkclickthroughdate AS lastRkClickThroughDate,
       a.retirementage AS retirementAge,
       income_accounts IS NOT NULL AS investmentobjectiveiexists,
       sumpayoutamount AS sumpayoutamount,
       a.servicetier AS serviceTier,
       b.initcontribpct AS initContribPct,
       a.initsalary AS initSalary,
       a.increasedsavings AS increasedSavings,
       a.stoplightdata.initialinvestmentstoplight AS initialInvestmentStoplight,
       a.stoplightdata.initialsavingsstoplight AS initialSavingsStoplight,
       a.stoplightdata.initialretirementincomestoplight AS initialRetirementIncomeStoplight,
       a.stoplightdata.initialcompanystockstoplight AS initialCompanyStockStoplight,
       a.stoplightdata.registrationinvestmentstoplight AS registrationInvestmentStoplight,
       a.stoplightdata.registrationsavingsstoplight AS registrationSavingsStoplight,
       a.stoplightdata.registrationretirementincomestoplight AS registrationRetirementIncomeStoplight,
       a.stoplightdata.investmentstoplight AS investmentStoplight,
       a.stoplightdata.savingsstoplight AS savingsStoplight,
       a.stoplightdata.retirementincomestoplight AS retirementIncomeStoplight,
       a.stoplightdata.riskstoplight AS riskStoplight,
       a.stoplightdata.diversificationstoplight AS diversificationStoplight,
       a.stoplightdata.companystockstoplight AS companyStockStoplight,
       a.stoplightdata.tdfstoplight AS tdfStoplight,
       a.savings AS savings,
       a.currentriskvalue AS currentRiskValue,
       a.currentexpectedreturn AS currentExpectedReturn,
       a.marketsigma AS marketSigma,
       c.stoplightdata.companystockstoplightdata.unrestrictedcompanystockpercent AS unrestrictedCompanyStockPercent,
       a.totallcfallocationpct AS totalLcfAllocationPct,
       a.lastupdated AS json_lastUpdated,
       a.stoplightdata.lastupdated AS stoplightDatalastUpdated,
       a.stoplightdata.stoplightlastupdated AS stoplightDatastoplightLastUpdated
FROM profiles a
LEFT JOIN profiles b USING (userid, planownerid, recordkeeperid, datenum)
LEFT JOIN profiles c USING (userid, planownerid, recordkeeperid, datenum)
LEFT JOIN profiles d USING (userid, planownerid, recordkeeperid, datenum)
LEFT JOIN enrollment_crossed USING (userid, planownerid, recordkeeperid, datenum)
LEFT JOIN income_payout_crossed USING (userid, planownerid, recordkeeperid, datenum)
