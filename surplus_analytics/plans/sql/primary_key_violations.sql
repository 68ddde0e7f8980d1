-- primary_key_violations: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, provider_id AS key_value, count(*) AS row_count FROM providers GROUP BY provider_id HAVING provider_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'receivers' AS table_name, receiver_id AS key_value, count(*) AS row_count FROM receivers GROUP BY receiver_id HAVING receiver_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'food_listings' AS table_name, food_id AS key_value, count(*) AS row_count FROM food_listings GROUP BY food_id HAVING food_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'claims' AS table_name, claim_id AS key_value, count(*) AS row_count FROM claims GROUP BY claim_id HAVING claim_id IS NULL OR count(*) > 1
