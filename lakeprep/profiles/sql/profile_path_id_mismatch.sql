SELECT object_key, line_no, datenum, userid, keeper AS folder_keeper, recordkeeperid AS json_keeper,
       plan_owner AS folder_owner, planownerid AS json_owner,
       CASE WHEN keeper IS DISTINCT FROM recordkeeperid AND plan_owner IS DISTINCT FROM planownerid THEN 'both'
            WHEN keeper IS DISTINCT FROM recordkeeperid THEN 'keeper'
            WHEN plan_owner IS DISTINCT FROM planownerid THEN 'owner' END AS mismatch
FROM delivered_profiles
WHERE keeper IS NOT NULL AND mismatch IS NOT NULL
