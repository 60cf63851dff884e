WITH days AS (
    SELECT database_name, table_name, table_location,
           strftime(unnest(generate_series(DATE '2019-11-20', DATE '2019-12-09', INTERVAL 1 DAY)), '%Y-%m-%d') AS partition_value
    FROM catalog_tables
    WHERE database_name = 'eventbus' AND table_name = 'household_job_updated' AND table_location IS NOT NULL
), located AS (
    SELECT partition_value, coalesce(p.partition_location, table_location || 'date=' || partition_value || '/') AS partition_location,
           p.partition_location IS NOT NULL AS was_registered
    FROM days LEFT JOIN catalog_partitions p USING (database_name, table_name, partition_value)
)
SELECT *, (SELECT count(*) FROM lake_records
           WHERE starts_with(object_key, regexp_replace(partition_location, '/?$', '/'))) AS record_count
FROM located
