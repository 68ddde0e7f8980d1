-- run_parameterized_query: the example question with its parameters bound (DuckDB dialect).
SELECT location AS city, count(*) AS listings, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM food_listings
WHERE food_type = 'Vegetarian' AND meal_type = 'Dinner'
GROUP BY location
