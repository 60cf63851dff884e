SELECT object_key, line_no, unnest(json_keys(doc, '$.accounts')) AS account_id, userid, planownerid, recordkeeperid,
       unnest(account_list).investmentobjective AS investment_objective, unnest(account_list).payoutamount AS payout_amount
FROM delivered_profiles
