-- filtered_listings: statement of the rows the report returns (DuckDB dialect).
SELECT f.food_id, f.food_name, f.quantity, CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) AS expiry_date, f.location AS city,
       f.food_type, f.meal_type, p.provider_id, p.name AS provider_name, p.contact AS provider_contact
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
ORDER BY expiry_date ASC NULLS FIRST, f.quantity DESC NULLS LAST, f.food_id ASC
