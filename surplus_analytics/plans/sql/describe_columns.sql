-- describe_columns: statement of the rows the job returns (DuckDB dialect).
SELECT 'providers' AS table_name, 'provider_id' AS column_name, count(provider_id) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(provider_id) AS mean, stddev_samp(provider_id) AS std,
       CAST(min(provider_id) AS DOUBLE) AS min, quantile_cont(provider_id, 0.25) AS p25, quantile_cont(provider_id, 0.5) AS p50,
       quantile_cont(provider_id, 0.75) AS p75, CAST(max(provider_id) AS DOUBLE) AS max FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'name' AS column_name, count(name) AS count,
       CASE WHEN count(name) > 0 THEN count(DISTINCT name) END AS "unique",
       (SELECT name FROM providers WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name ASC LIMIT 1) AS top,
       (SELECT count(*) FROM providers WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'type' AS column_name, count(type) AS count,
       CASE WHEN count(type) > 0 THEN count(DISTINCT type) END AS "unique",
       (SELECT type FROM providers WHERE type IS NOT NULL GROUP BY type ORDER BY count(*) DESC, type ASC LIMIT 1) AS top,
       (SELECT count(*) FROM providers WHERE type IS NOT NULL GROUP BY type ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'address' AS column_name, count(address) AS count,
       CASE WHEN count(address) > 0 THEN count(DISTINCT address) END AS "unique",
       (SELECT address FROM providers WHERE address IS NOT NULL GROUP BY address ORDER BY count(*) DESC, address ASC LIMIT 1) AS top,
       (SELECT count(*) FROM providers WHERE address IS NOT NULL GROUP BY address ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'city' AS column_name, count(city) AS count,
       CASE WHEN count(city) > 0 THEN count(DISTINCT city) END AS "unique",
       (SELECT city FROM providers WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1) AS top,
       (SELECT count(*) FROM providers WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'contact' AS column_name, count(contact) AS count,
       CASE WHEN count(contact) > 0 THEN count(DISTINCT contact) END AS "unique",
       (SELECT contact FROM providers WHERE contact IS NOT NULL GROUP BY contact ORDER BY count(*) DESC, contact ASC LIMIT 1) AS top,
       (SELECT count(*) FROM providers WHERE contact IS NOT NULL GROUP BY contact ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM providers
UNION ALL
SELECT 'receivers' AS table_name, 'receiver_id' AS column_name, count(receiver_id) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(receiver_id) AS mean, stddev_samp(receiver_id) AS std,
       CAST(min(receiver_id) AS DOUBLE) AS min, quantile_cont(receiver_id, 0.25) AS p25, quantile_cont(receiver_id, 0.5) AS p50,
       quantile_cont(receiver_id, 0.75) AS p75, CAST(max(receiver_id) AS DOUBLE) AS max FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'name' AS column_name, count(name) AS count,
       CASE WHEN count(name) > 0 THEN count(DISTINCT name) END AS "unique",
       (SELECT name FROM receivers WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name ASC LIMIT 1) AS top,
       (SELECT count(*) FROM receivers WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'type' AS column_name, count(type) AS count,
       CASE WHEN count(type) > 0 THEN count(DISTINCT type) END AS "unique",
       (SELECT type FROM receivers WHERE type IS NOT NULL GROUP BY type ORDER BY count(*) DESC, type ASC LIMIT 1) AS top,
       (SELECT count(*) FROM receivers WHERE type IS NOT NULL GROUP BY type ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'city' AS column_name, count(city) AS count,
       CASE WHEN count(city) > 0 THEN count(DISTINCT city) END AS "unique",
       (SELECT city FROM receivers WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1) AS top,
       (SELECT count(*) FROM receivers WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM receivers
UNION ALL
SELECT 'receivers' AS table_name, 'contact' AS column_name, count(contact) AS count,
       CASE WHEN count(contact) > 0 THEN count(DISTINCT contact) END AS "unique",
       (SELECT contact FROM receivers WHERE contact IS NOT NULL GROUP BY contact ORDER BY count(*) DESC, contact ASC LIMIT 1) AS top,
       (SELECT count(*) FROM receivers WHERE contact IS NOT NULL GROUP BY contact ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM receivers
UNION ALL
SELECT 'food_listings' AS table_name, 'food_id' AS column_name, count(food_id) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(food_id) AS mean, stddev_samp(food_id) AS std,
       CAST(min(food_id) AS DOUBLE) AS min, quantile_cont(food_id, 0.25) AS p25, quantile_cont(food_id, 0.5) AS p50,
       quantile_cont(food_id, 0.75) AS p75, CAST(max(food_id) AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'food_name' AS column_name, count(food_name) AS count,
       CASE WHEN count(food_name) > 0 THEN count(DISTINCT food_name) END AS "unique",
       (SELECT food_name FROM food_listings WHERE food_name IS NOT NULL GROUP BY food_name ORDER BY count(*) DESC, food_name ASC LIMIT 1) AS top,
       (SELECT count(*) FROM food_listings WHERE food_name IS NOT NULL GROUP BY food_name ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'quantity' AS column_name, count(quantity) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(quantity) AS mean, stddev_samp(quantity) AS std,
       CAST(min(quantity) AS DOUBLE) AS min, quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50,
       quantile_cont(quantity, 0.75) AS p75, CAST(max(quantity) AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'expiry_date' AS column_name, count(expiry_date) AS count,
       CASE WHEN count(expiry_date) > 0 THEN count(DISTINCT expiry_date) END AS "unique",
       (SELECT expiry_date FROM food_listings WHERE expiry_date IS NOT NULL GROUP BY expiry_date ORDER BY count(*) DESC, expiry_date ASC LIMIT 1) AS top,
       (SELECT count(*) FROM food_listings WHERE expiry_date IS NOT NULL GROUP BY expiry_date ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'provider_id' AS column_name, count(provider_id) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(provider_id) AS mean, stddev_samp(provider_id) AS std,
       CAST(min(provider_id) AS DOUBLE) AS min, quantile_cont(provider_id, 0.25) AS p25, quantile_cont(provider_id, 0.5) AS p50,
       quantile_cont(provider_id, 0.75) AS p75, CAST(max(provider_id) AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'provider_type' AS column_name, count(provider_type) AS count,
       CASE WHEN count(provider_type) > 0 THEN count(DISTINCT provider_type) END AS "unique",
       (SELECT provider_type FROM food_listings WHERE provider_type IS NOT NULL GROUP BY provider_type ORDER BY count(*) DESC, provider_type ASC LIMIT 1) AS top,
       (SELECT count(*) FROM food_listings WHERE provider_type IS NOT NULL GROUP BY provider_type ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'location' AS column_name, count(location) AS count,
       CASE WHEN count(location) > 0 THEN count(DISTINCT location) END AS "unique",
       (SELECT location FROM food_listings WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC, location ASC LIMIT 1) AS top,
       (SELECT count(*) FROM food_listings WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'food_type' AS column_name, count(food_type) AS count,
       CASE WHEN count(food_type) > 0 THEN count(DISTINCT food_type) END AS "unique",
       (SELECT food_type FROM food_listings WHERE food_type IS NOT NULL GROUP BY food_type ORDER BY count(*) DESC, food_type ASC LIMIT 1) AS top,
       (SELECT count(*) FROM food_listings WHERE food_type IS NOT NULL GROUP BY food_type ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'food_listings' AS table_name, 'meal_type' AS column_name, count(meal_type) AS count,
       CASE WHEN count(meal_type) > 0 THEN count(DISTINCT meal_type) END AS "unique",
       (SELECT meal_type FROM food_listings WHERE meal_type IS NOT NULL GROUP BY meal_type ORDER BY count(*) DESC, meal_type ASC LIMIT 1) AS top,
       (SELECT count(*) FROM food_listings WHERE meal_type IS NOT NULL GROUP BY meal_type ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM food_listings
UNION ALL
SELECT 'claims' AS table_name, 'claim_id' AS column_name, count(claim_id) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(claim_id) AS mean, stddev_samp(claim_id) AS std,
       CAST(min(claim_id) AS DOUBLE) AS min, quantile_cont(claim_id, 0.25) AS p25, quantile_cont(claim_id, 0.5) AS p50,
       quantile_cont(claim_id, 0.75) AS p75, CAST(max(claim_id) AS DOUBLE) AS max FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'food_id' AS column_name, count(food_id) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(food_id) AS mean, stddev_samp(food_id) AS std,
       CAST(min(food_id) AS DOUBLE) AS min, quantile_cont(food_id, 0.25) AS p25, quantile_cont(food_id, 0.5) AS p50,
       quantile_cont(food_id, 0.75) AS p75, CAST(max(food_id) AS DOUBLE) AS max FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'receiver_id' AS column_name, count(receiver_id) AS count, CAST(NULL AS BIGINT) AS "unique",
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(receiver_id) AS mean, stddev_samp(receiver_id) AS std,
       CAST(min(receiver_id) AS DOUBLE) AS min, quantile_cont(receiver_id, 0.25) AS p25, quantile_cont(receiver_id, 0.5) AS p50,
       quantile_cont(receiver_id, 0.75) AS p75, CAST(max(receiver_id) AS DOUBLE) AS max FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'status' AS column_name, count(status) AS count,
       CASE WHEN count(status) > 0 THEN count(DISTINCT status) END AS "unique",
       (SELECT status FROM claims WHERE status IS NOT NULL GROUP BY status ORDER BY count(*) DESC, status ASC LIMIT 1) AS top,
       (SELECT count(*) FROM claims WHERE status IS NOT NULL GROUP BY status ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'timestamp' AS column_name, count(timestamp) AS count,
       CASE WHEN count(timestamp) > 0 THEN count(DISTINCT timestamp) END AS "unique",
       (SELECT timestamp FROM claims WHERE timestamp IS NOT NULL GROUP BY timestamp ORDER BY count(*) DESC, timestamp ASC LIMIT 1) AS top,
       (SELECT count(*) FROM claims WHERE timestamp IS NOT NULL GROUP BY timestamp ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25,
       CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM claims
