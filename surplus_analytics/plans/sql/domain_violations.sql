-- domain_violations: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, provider_id AS key_value, 'provider_id' AS column_name, CAST(provider_id AS VARCHAR) AS value FROM providers WHERE provider_id < 1
UNION
SELECT 'receivers' AS table_name, receiver_id AS key_value, 'receiver_id' AS column_name, CAST(receiver_id AS VARCHAR) AS value FROM receivers WHERE receiver_id < 1
UNION
SELECT 'food_listings' AS table_name, food_id AS key_value, 'food_id' AS column_name, CAST(food_id AS VARCHAR) AS value FROM food_listings WHERE food_id < 1
UNION
SELECT 'food_listings' AS table_name, food_id AS key_value, 'provider_id' AS column_name, CAST(provider_id AS VARCHAR) AS value FROM food_listings WHERE provider_id < 1
UNION
SELECT 'claims' AS table_name, claim_id AS key_value, 'claim_id' AS column_name, CAST(claim_id AS VARCHAR) AS value FROM claims WHERE claim_id < 1
UNION
SELECT 'claims' AS table_name, claim_id AS key_value, 'food_id' AS column_name, CAST(food_id AS VARCHAR) AS value FROM claims WHERE food_id < 1
UNION
SELECT 'claims' AS table_name, claim_id AS key_value, 'receiver_id' AS column_name, CAST(receiver_id AS VARCHAR) AS value FROM claims WHERE receiver_id < 1
UNION
SELECT 'food_listings', food_id, 'quantity', CAST(quantity AS VARCHAR) FROM food_listings WHERE quantity < 0
UNION
SELECT 'providers', provider_id, 'type', type FROM providers WHERE type IS NOT NULL AND type NOT IN (SELECT value FROM allowed_values WHERE column_name = 'provider_type')
UNION
SELECT 'food_listings', food_id, 'provider_type', provider_type FROM food_listings WHERE provider_type IS NOT NULL AND provider_type NOT IN (SELECT value FROM allowed_values WHERE column_name = 'provider_type')
UNION
SELECT 'food_listings', food_id, 'food_type', food_type FROM food_listings WHERE food_type IS NOT NULL AND food_type NOT IN (SELECT value FROM allowed_values WHERE column_name = 'food_type')
UNION
SELECT 'food_listings', food_id, 'meal_type', meal_type FROM food_listings WHERE meal_type IS NOT NULL AND meal_type NOT IN (SELECT value FROM allowed_values WHERE column_name = 'meal_type')
UNION
SELECT 'claims', claim_id, 'status', status FROM claims WHERE status IS NOT NULL AND status NOT IN (SELECT value FROM allowed_values WHERE column_name = 'status')
