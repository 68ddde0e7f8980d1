-- monthly_supply_by_food_type: statement of the rows the report returns (DuckDB dialect).
SELECT CAST(date_trunc('month', CAST(coalesce(try_strptime(trim(expiry_date), '%Y-%m-%d'), try_strptime(trim(expiry_date), '%m/%d/%Y')) AS DATE)) AS DATE) AS expiry_month, food_type,
       count(*) AS listings, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM food_listings
WHERE CAST(coalesce(try_strptime(trim(expiry_date), '%Y-%m-%d'), try_strptime(trim(expiry_date), '%m/%d/%Y')) AS DATE) IS NOT NULL
GROUP BY 1, 2
