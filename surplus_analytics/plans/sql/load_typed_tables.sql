-- load_typed_tables: statement of the rows the job returns (DuckDB dialect).
WITH p AS (SELECT DISTINCT provider_id, name, type, address, city, regexp_replace(contact, '[^0-9x+]', '', 'g') AS contact FROM providers),
p_keyed AS (
  SELECT * FROM p
  WHERE provider_id IS NOT NULL AND provider_id IN (SELECT provider_id FROM p GROUP BY provider_id HAVING count(*) = 1)
),
r AS (SELECT DISTINCT receiver_id, name, type, city, regexp_replace(contact, '[^0-9x+]', '', 'g') AS contact FROM receivers),
r_keyed AS (
  SELECT * FROM r
  WHERE receiver_id IS NOT NULL AND receiver_id IN (SELECT receiver_id FROM r GROUP BY receiver_id HAVING count(*) = 1)
),
f AS (
  SELECT DISTINCT food_id, food_name, quantity, CAST(coalesce(try_strptime(trim(expiry_date), '%Y-%m-%d'), try_strptime(trim(expiry_date), '%m/%d/%Y')) AS DATE) AS expiry_date, provider_id,
         provider_type, location, food_type, meal_type
  FROM food_listings
),
f_keyed AS (
  SELECT * FROM f
  WHERE food_id IS NOT NULL AND food_id IN (SELECT food_id FROM f GROUP BY food_id HAVING count(*) = 1)
),
f_loaded AS (
  SELECT * FROM f_keyed
  WHERE provider_id IS NULL OR provider_id IN (SELECT provider_id FROM p_keyed)
),
c AS (SELECT DISTINCT claim_id, food_id, receiver_id, status, CAST(coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y')) AS TIMESTAMP) AS ts FROM claims),
c_keyed AS (
  SELECT * FROM c
  WHERE claim_id IS NOT NULL AND claim_id IN (SELECT claim_id FROM c GROUP BY claim_id HAVING count(*) = 1)
),
c_loaded AS (
  SELECT * FROM c_keyed
  WHERE (food_id IS NULL OR food_id IN (SELECT food_id FROM f_loaded))
    AND (receiver_id IS NULL OR receiver_id IN (SELECT receiver_id FROM r_keyed))
),
counts AS (
  SELECT 'providers' AS table_name, (SELECT count(*) FROM providers) AS n_read,
         (SELECT count(*) FROM p) AS n_distinct, (SELECT count(*) FROM p_keyed) AS n_loaded
  UNION ALL
  SELECT 'receivers', (SELECT count(*) FROM receivers), (SELECT count(*) FROM r), (SELECT count(*) FROM r_keyed)
  UNION ALL
  SELECT 'food_listings', (SELECT count(*) FROM food_listings), (SELECT count(*) FROM f), (SELECT count(*) FROM f_loaded)
  UNION ALL
  SELECT 'claims', (SELECT count(*) FROM claims), (SELECT count(*) FROM c), (SELECT count(*) FROM c_loaded)
)
SELECT table_name, n_read AS rows_read, n_read - n_distinct AS duplicates_removed,
       n_distinct - n_loaded AS rows_rejected, n_loaded AS rows_loaded
FROM counts
