-- Each column name of the raw file, in order, with spaces replaced by underscores.
SELECT CAST(column_index AS INTEGER) AS ordinal, column_name AS source_name,
       replace(column_name, ' ', '_') AS curated_name,
       replace(column_name, ' ', '_') <> column_name AS changed
FROM duckdb_columns()
WHERE table_name = 'roster_raw'
