-- seed_tables_if_empty: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, count(*) AS rows_loaded FROM providers
UNION ALL SELECT 'receivers', count(*) FROM receivers
UNION ALL SELECT 'food_listings', count(*) FROM food_listings
UNION ALL SELECT 'claims', count(*) FROM claims
