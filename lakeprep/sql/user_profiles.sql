-- The archive rows that have all three ids.
SELECT * FROM profiles
WHERE userid IS NOT NULL AND planownerid IS NOT NULL AND recordkeeperid IS NOT NULL
