-- distinct_counts: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, 'provider_id' AS column_name, count(DISTINCT provider_id) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'name' AS column_name, count(DISTINCT name) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'type' AS column_name, count(DISTINCT type) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'address' AS column_name, count(DISTINCT address) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'city' AS column_name, count(DISTINCT city) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'contact' AS column_name, count(DISTINCT contact) AS distinct_count FROM providers
UNION ALL
SELECT 'receivers' AS table_name, 'receiver_id' AS column_name, count(DISTINCT receiver_id) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'name' AS column_name, count(DISTINCT name) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'type' AS column_name, count(DISTINCT type) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'city' AS column_name, count(DISTINCT city) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'contact' AS column_name, count(DISTINCT contact) AS distinct_count FROM receivers
UNION ALL
SELECT 'food_listings' AS table_name, 'food_id' AS column_name, count(DISTINCT food_id) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'food_name' AS column_name, count(DISTINCT food_name) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'quantity' AS column_name, count(DISTINCT quantity) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'expiry_date' AS column_name, count(DISTINCT expiry_date) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'provider_id' AS column_name, count(DISTINCT provider_id) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'provider_type' AS column_name, count(DISTINCT provider_type) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'location' AS column_name, count(DISTINCT location) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'food_type' AS column_name, count(DISTINCT food_type) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'meal_type' AS column_name, count(DISTINCT meal_type) AS distinct_count FROM food_listings
UNION ALL
SELECT 'claims' AS table_name, 'claim_id' AS column_name, count(DISTINCT claim_id) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'food_id' AS column_name, count(DISTINCT food_id) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'receiver_id' AS column_name, count(DISTINCT receiver_id) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'status' AS column_name, count(DISTINCT status) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'timestamp' AS column_name, count(DISTINCT timestamp) AS distinct_count FROM claims
