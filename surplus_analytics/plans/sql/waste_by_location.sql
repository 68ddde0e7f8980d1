-- waste_by_location: statement of the rows the report returns (DuckDB dialect).
SELECT f.location, count(*) AS wasted_lots, CAST(sum(f.quantity) AS BIGINT) AS wasted_quantity
FROM food_listings f
WHERE CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) < DATE '2024-07-01' AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.food_id = f.food_id)
GROUP BY f.location
ORDER BY wasted_quantity DESC NULLS LAST, f.location ASC NULLS LAST
