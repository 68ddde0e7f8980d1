-- meal_type_options: statement of the rows the report returns (DuckDB dialect).
SELECT DISTINCT meal_type FROM food_listings WHERE meal_type IS NOT NULL ORDER BY meal_type
