WITH below AS (
    SELECT *, NOT ends_with(object_key, '/') AS is_file,
           unnest([object_key[:n] FOR n IN generate_series(1, length(object_key)) IF object_key[n] = '/']) AS folder
    FROM lake_objects
)
SELECT folder, CAST(len(string_split(folder, '/')) - 1 AS INT) AS depth,
       count(DISTINCT split_part(remainder, '/', 1)) FILTER (contains(remainder, '/')) AS subfolder_count,
       count(*) FILTER (is_file AND NOT contains(remainder, '/')) AS direct_files, count(*) FILTER (is_file) AS total_files,
       CAST(coalesce(sum(size_bytes) FILTER (is_file), 0) AS BIGINT) AS total_bytes, max(last_modified) FILTER (is_file) AS newest_file
FROM (SELECT *, object_key[length(folder) + 1:] AS remainder FROM below)
GROUP BY folder
