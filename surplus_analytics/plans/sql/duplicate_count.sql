-- duplicate_count: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, (SELECT count(*) FROM providers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM providers)) AS duplicate_rows
UNION ALL
SELECT 'receivers' AS table_name, (SELECT count(*) FROM receivers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM receivers)) AS duplicate_rows
UNION ALL
SELECT 'food_listings' AS table_name, (SELECT count(*) FROM food_listings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_listings)) AS duplicate_rows
UNION ALL
SELECT 'claims' AS table_name, (SELECT count(*) FROM claims) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS duplicate_rows
