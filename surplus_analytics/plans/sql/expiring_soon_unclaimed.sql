-- expiring_soon_unclaimed: statement of the rows the report returns (DuckDB dialect).
SELECT f.food_id, f.food_name, f.quantity, CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) AS expiry_date,
       f.location, f.provider_id, p.contact AS provider_contact
FROM food_listings f LEFT JOIN providers p ON p.provider_id = f.provider_id
WHERE CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-07-01' + INTERVAL 3 DAY
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.food_id = f.food_id)
ORDER BY expiry_date ASC, f.quantity DESC NULLS LAST, f.food_id ASC
