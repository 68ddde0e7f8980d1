-- expired_unclaimed: statement of the rows the report returns (DuckDB dialect).
SELECT f.food_id, f.food_name, CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) AS expiry_date, f.quantity
FROM food_listings f
WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.food_id = f.food_id)
  AND CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) < DATE '2024-07-01'
