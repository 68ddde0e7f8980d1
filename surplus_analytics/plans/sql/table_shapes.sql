-- table_shapes: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, count(*) AS row_count, 6 AS column_count FROM providers
UNION ALL
SELECT 'receivers' AS table_name, count(*) AS row_count, 5 AS column_count FROM receivers
UNION ALL
SELECT 'food_listings' AS table_name, count(*) AS row_count, 9 AS column_count FROM food_listings
UNION ALL
SELECT 'claims' AS table_name, count(*) AS row_count, 5 AS column_count FROM claims
