SELECT object_key, line_no,
       CASE WHEN coalesce(json_type(doc, '$.initContribPct'), 'NULL') = 'NULL' THEN 'missing'
            WHEN initcontribpct IS NULL THEN 'invalid'
            WHEN json_type(doc, '$.initContribPct') = 'OBJECT' THEN 'wrapped'
            ELSE 'bare' END AS contrib_form,
       initcontribpct AS init_contrib_pct,
       stoplightdata.companystockstoplightdata.unrestrictedcompanystockpercent AS company_stock_pct,
       coalesce(len(stoplightdata.outsideaccountholdings), 0) = 0 AS holdings_empty,
       coalesce(len(personalizationdata), 0) = 0 AS personalization_empty
FROM delivered_profiles
