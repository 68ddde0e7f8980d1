-- clean_food_listings: statement of the rows the job returns (DuckDB dialect).
SELECT food_id, food_name, quantity, CAST(coalesce(try_strptime(trim(expiry_date), '%Y-%m-%d'), try_strptime(trim(expiry_date), '%m/%d/%Y')) AS DATE) AS expiry_date, provider_id,
       provider_type, location, food_type, meal_type
FROM food_listings
