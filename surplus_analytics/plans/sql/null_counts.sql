-- null_counts: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, 'provider_id' AS column_name, count(*) - count(provider_id) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'name' AS column_name, count(*) - count(name) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'type' AS column_name, count(*) - count(type) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'address' AS column_name, count(*) - count(address) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'city' AS column_name, count(*) - count(city) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'contact' AS column_name, count(*) - count(contact) AS null_count FROM providers
UNION ALL
SELECT 'receivers' AS table_name, 'receiver_id' AS column_name, count(*) - count(receiver_id) AS null_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'name' AS column_name, count(*) - count(name) AS null_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'type' AS column_name, count(*) - count(type) AS null_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'city' AS column_name, count(*) - count(city) AS null_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'contact' AS column_name, count(*) - count(contact) AS null_count FROM receivers
UNION ALL
SELECT 'food_listings' AS table_name, 'food_id' AS column_name, count(*) - count(food_id) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'food_name' AS column_name, count(*) - count(food_name) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'quantity' AS column_name, count(*) - count(quantity) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'expiry_date' AS column_name, count(*) - count(expiry_date) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'provider_id' AS column_name, count(*) - count(provider_id) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'provider_type' AS column_name, count(*) - count(provider_type) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'location' AS column_name, count(*) - count(location) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'food_type' AS column_name, count(*) - count(food_type) AS null_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'meal_type' AS column_name, count(*) - count(meal_type) AS null_count FROM food_listings
UNION ALL
SELECT 'claims' AS table_name, 'claim_id' AS column_name, count(*) - count(claim_id) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'food_id' AS column_name, count(*) - count(food_id) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'receiver_id' AS column_name, count(*) - count(receiver_id) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'status' AS column_name, count(*) - count(status) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'timestamp' AS column_name, count(*) - count(timestamp) AS null_count FROM claims
