WITH RECURSIVE successors AS (
    SELECT integers['from_user_id'] AS source, integers['to_user_id'] AS target FROM table_lines
    WHERE table_name = 'user_migrations' AND source != target
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY integers['time'] DESC NULLS LAST, target) = 1
), resolved(source, final_user_id, hops) AS (
    SELECT source, target, 1 FROM successors WHERE target NOT IN (SELECT source FROM successors)
    UNION ALL
    SELECT s.source, final_user_id, hops + 1 FROM successors s JOIN resolved r ON s.target = r.source
)
SELECT source AS from_user_id, final_user_id, hops, hops IS NULL AS is_cyclic
FROM successors LEFT JOIN resolved USING (source)
