-- The rows of published extracts. fields is null unless the row is well-formed CSV.
SELECT object_key, line_no, body, split_part(object_key, '/', 2) AS datenum,
       CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
           IF(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2])
           FOR field IN regexp_extract_all(body || ',', '("([^"]|"")*"|[^,"]*),')] END AS fields
FROM extract_lines
WHERE regexp_full_match(object_key, 'raw/[^/]+/rni/rni_user/[^/]+\.csv')
