-- Holds while no partition exceeds the size of one compacted file.
SELECT regexp_extract(object_key, '^(?:[^/]*/)*?date(?:num)?=[^/]*/') AS partition_folder, count(DISTINCT object_key) AS source_files,
       count(doc) AS record_count, count(*) - count(doc) AS rejected_count, least(count(doc), 1) AS written_files
FROM lake_lines LEFT JOIN lake_records USING (object_key, line_no)
WHERE partition_folder != '' AND NOT ends_with(object_key, '/_MANIFEST')
GROUP BY ALL
