WITH headers AS (
    SELECT object_key, body AS header, [lower(name) FOR name IN fields] AS names FROM published_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY object_key)
), cells AS (
    SELECT datenum, column_name, nullif(fields[list_position(names, column_name)], '') AS cell,
           CASE WHEN regexp_full_match(cell, '[+-]?[0-9]{1,18}') THEN 'bigint'
                WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'double'
                WHEN lower(cell) IN ('true', 'false') THEN 'boolean'
                WHEN cell IS NOT NULL THEN 'string' END AS kind
    FROM published_lines JOIN headers USING (object_key), (SELECT DISTINCT unnest(names) AS column_name FROM headers)
    WHERE body != header AND len(fields) = len(names)
), merged AS (
    SELECT column_name, CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                             WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type
    FROM cells GROUP BY column_name
)
SELECT datenum, column_name, data_type, count(*) AS record_count, count(cell) AS filled_count
FROM cells JOIN merged USING (column_name) GROUP BY ALL
