-- update_listing_quantity: statement of the rows the job returns (DuckDB dialect).
WITH latest AS (
  SELECT food_id, quantity FROM listing_changes
  WHERE op = 'set_quantity' AND food_id IS NOT NULL AND quantity >= 0
  QUALIFY row_number() OVER (PARTITION BY food_id ORDER BY seq DESC) = 1
)
SELECT f.food_id, f.food_name,
       CASE WHEN l.food_id IS NOT NULL THEN l.quantity ELSE f.quantity END AS quantity,
       f.expiry_date, f.provider_id, f.provider_type, f.location, f.food_type, f.meal_type
FROM food_listings f LEFT JOIN latest l ON f.food_id = l.food_id
