-- upsert_listings: statement of the rows the job returns (DuckDB dialect).
WITH latest AS (
  SELECT * FROM listing_changes
  WHERE op = 'upsert' AND food_id >= 1
    AND provider_id IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
    AND (quantity IS NULL OR quantity >= 0)
    AND (provider_type IS NULL OR provider_type IN (SELECT value FROM allowed_values WHERE column_name = 'provider_type')) AND (food_type IS NULL OR food_type IN (SELECT value FROM allowed_values WHERE column_name = 'food_type'))
    AND (meal_type IS NULL OR meal_type IN (SELECT value FROM allowed_values WHERE column_name = 'meal_type'))
  QUALIFY row_number() OVER (PARTITION BY food_id ORDER BY seq DESC) = 1
)
SELECT food_id, food_name, quantity, expiry_date, provider_id, provider_type, location, food_type, meal_type FROM food_listings WHERE food_id NOT IN (SELECT food_id FROM latest)
UNION ALL
SELECT food_id, food_name, quantity, expiry_date, provider_id, provider_type, location, food_type, meal_type FROM latest
