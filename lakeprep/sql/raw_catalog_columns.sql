-- The first entry of each column name in the tables of the crawled database.
SELECT table_name, entry.column_name, entry.data_type
FROM (SELECT table_name, unnest(table_columns) AS entry, generate_subscripts(table_columns, 1) AS place
      FROM catalog_tables WHERE database_name = 'datalake_raw')
WHERE entry.column_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, entry.column_name ORDER BY place) = 1
