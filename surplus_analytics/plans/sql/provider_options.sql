-- provider_options: statement of the rows the report returns (DuckDB dialect).
SELECT DISTINCT name FROM providers WHERE name IS NOT NULL ORDER BY name
