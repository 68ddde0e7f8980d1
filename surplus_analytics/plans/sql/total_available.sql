-- total_available: statement of the rows the report returns (DuckDB dialect).
SELECT CAST(sum(quantity) AS BIGINT) AS total_available
FROM food_listings
WHERE CAST(coalesce(try_strptime(trim(expiry_date), '%Y-%m-%d'), try_strptime(trim(expiry_date), '%m/%d/%Y')) AS DATE) >= DATE '2024-07-01'
