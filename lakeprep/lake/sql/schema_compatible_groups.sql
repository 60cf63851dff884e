WITH RECURSIVE files AS (
    SELECT object_key, raw_folder, list_sort(list(DISTINCT column_name)) AS names
    FROM lake_fields WHERE raw_folder IS NOT NULL GROUP BY ALL
), shapes AS (
    SELECT raw_folder, names, min(object_key) AS shape FROM files GROUP BY ALL
), links AS (
    SELECT a.shape, b.shape AS other FROM shapes a JOIN shapes b USING (raw_folder)
    WHERE 10 * len(list_intersect(a.names, b.names)) >= 7 * len(list_distinct(a.names || b.names))
), reach(shape, other) AS (
    SELECT shape, shape FROM shapes
    UNION
    SELECT links.other, reach.other FROM reach JOIN links USING (shape) WHERE reach.other < links.other
)
SELECT object_key, raw_folder, family_key, CAST(len(names) AS INT) AS field_count, count(*) OVER (PARTITION BY family_key) AS family_files
FROM files JOIN shapes USING (raw_folder, names)
JOIN (SELECT shape, min(other) AS family_key FROM reach GROUP BY ALL) USING (shape)
