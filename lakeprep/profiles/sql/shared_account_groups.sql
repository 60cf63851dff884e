WITH RECURSIVE held AS (
    SELECT DISTINCT {'id': userid, 'owner': planownerid, 'keeper': recordkeeperid} AS holder, unnest(map_keys(accounts)) AS account
    FROM user_profiles
), links AS (
    SELECT DISTINCT a.account, b.account AS other FROM held a JOIN held b USING (holder)
), reach(account, other) AS (
    SELECT account, min(other) FROM links GROUP BY account HAVING account = min(other)
    UNION
    SELECT links.other, reach.other FROM reach JOIN links USING (account)
), members AS (
    SELECT holder, account, min(other) AS group_account FROM held JOIN reach USING (account) GROUP BY ALL
)
SELECT DISTINCT holder.id AS userid, holder.owner AS planownerid, holder.keeper AS recordkeeperid, group_account,
       group_users, group_accounts
FROM members
JOIN (SELECT group_account, count(DISTINCT holder) AS group_users, count(DISTINCT account) AS group_accounts
      FROM members GROUP BY ALL) USING (group_account)
