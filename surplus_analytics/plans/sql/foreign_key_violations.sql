-- foreign_key_violations: statement of the rows the job returns (DuckDB dialect).
SELECT 'food_listings' AS table_name, c.food_id AS key_value, 'provider_id' AS column_name, c.provider_id AS value FROM food_listings c WHERE c.provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
UNION
SELECT 'claims' AS table_name, c.claim_id AS key_value, 'food_id' AS column_name, c.food_id AS value FROM claims c WHERE c.food_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_listings p WHERE p.food_id = c.food_id)
UNION
SELECT 'claims' AS table_name, c.claim_id AS key_value, 'receiver_id' AS column_name, c.receiver_id AS value FROM claims c WHERE c.receiver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receivers p WHERE p.receiver_id = c.receiver_id)
