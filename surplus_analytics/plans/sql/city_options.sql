-- city_options: statement of the rows the report returns (DuckDB dialect).
SELECT DISTINCT city FROM (
  SELECT city FROM providers UNION ALL SELECT location AS city FROM food_listings
) WHERE city IS NOT NULL
ORDER BY city
