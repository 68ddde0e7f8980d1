-- profile_raw_tables: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, 1 AS position, 'provider_id' AS column_name, 'bigint' AS data_type, count(provider_id) AS non_null_count, count(*) - count(provider_id) AS null_count, count(DISTINCT provider_id) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 2 AS position, 'name' AS column_name, 'string' AS data_type, count(name) AS non_null_count, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 3 AS position, 'type' AS column_name, 'string' AS data_type, count(type) AS non_null_count, count(*) - count(type) AS null_count, count(DISTINCT type) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 4 AS position, 'address' AS column_name, 'string' AS data_type, count(address) AS non_null_count, count(*) - count(address) AS null_count, count(DISTINCT address) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 5 AS position, 'city' AS column_name, 'string' AS data_type, count(city) AS non_null_count, count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 6 AS position, 'contact' AS column_name, 'string' AS data_type, count(contact) AS non_null_count, count(*) - count(contact) AS null_count, count(DISTINCT contact) AS distinct_count FROM providers
UNION ALL
SELECT 'receivers' AS table_name, 1 AS position, 'receiver_id' AS column_name, 'bigint' AS data_type, count(receiver_id) AS non_null_count, count(*) - count(receiver_id) AS null_count, count(DISTINCT receiver_id) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 2 AS position, 'name' AS column_name, 'string' AS data_type, count(name) AS non_null_count, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 3 AS position, 'type' AS column_name, 'string' AS data_type, count(type) AS non_null_count, count(*) - count(type) AS null_count, count(DISTINCT type) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 4 AS position, 'city' AS column_name, 'string' AS data_type, count(city) AS non_null_count, count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 5 AS position, 'contact' AS column_name, 'string' AS data_type, count(contact) AS non_null_count, count(*) - count(contact) AS null_count, count(DISTINCT contact) AS distinct_count FROM receivers
UNION ALL
SELECT 'food_listings' AS table_name, 1 AS position, 'food_id' AS column_name, 'bigint' AS data_type, count(food_id) AS non_null_count, count(*) - count(food_id) AS null_count, count(DISTINCT food_id) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 2 AS position, 'food_name' AS column_name, 'string' AS data_type, count(food_name) AS non_null_count, count(*) - count(food_name) AS null_count, count(DISTINCT food_name) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 3 AS position, 'quantity' AS column_name, 'bigint' AS data_type, count(quantity) AS non_null_count, count(*) - count(quantity) AS null_count, count(DISTINCT quantity) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 4 AS position, 'expiry_date' AS column_name, 'string' AS data_type, count(expiry_date) AS non_null_count, count(*) - count(expiry_date) AS null_count, count(DISTINCT expiry_date) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 5 AS position, 'provider_id' AS column_name, 'bigint' AS data_type, count(provider_id) AS non_null_count, count(*) - count(provider_id) AS null_count, count(DISTINCT provider_id) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 6 AS position, 'provider_type' AS column_name, 'string' AS data_type, count(provider_type) AS non_null_count, count(*) - count(provider_type) AS null_count, count(DISTINCT provider_type) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 7 AS position, 'location' AS column_name, 'string' AS data_type, count(location) AS non_null_count, count(*) - count(location) AS null_count, count(DISTINCT location) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 8 AS position, 'food_type' AS column_name, 'string' AS data_type, count(food_type) AS non_null_count, count(*) - count(food_type) AS null_count, count(DISTINCT food_type) AS distinct_count FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 9 AS position, 'meal_type' AS column_name, 'string' AS data_type, count(meal_type) AS non_null_count, count(*) - count(meal_type) AS null_count, count(DISTINCT meal_type) AS distinct_count FROM food_listings
UNION ALL
SELECT 'claims' AS table_name, 1 AS position, 'claim_id' AS column_name, 'bigint' AS data_type, count(claim_id) AS non_null_count, count(*) - count(claim_id) AS null_count, count(DISTINCT claim_id) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 2 AS position, 'food_id' AS column_name, 'bigint' AS data_type, count(food_id) AS non_null_count, count(*) - count(food_id) AS null_count, count(DISTINCT food_id) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 3 AS position, 'receiver_id' AS column_name, 'bigint' AS data_type, count(receiver_id) AS non_null_count, count(*) - count(receiver_id) AS null_count, count(DISTINCT receiver_id) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 4 AS position, 'status' AS column_name, 'string' AS data_type, count(status) AS non_null_count, count(*) - count(status) AS null_count, count(DISTINCT status) AS distinct_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 5 AS position, 'timestamp' AS column_name, 'string' AS data_type, count(timestamp) AS non_null_count, count(*) - count(timestamp) AS null_count, count(DISTINCT timestamp) AS distinct_count FROM claims
