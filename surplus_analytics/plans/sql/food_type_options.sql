-- food_type_options: statement of the rows the report returns (DuckDB dialect).
SELECT DISTINCT food_type FROM food_listings WHERE food_type IS NOT NULL ORDER BY food_type
