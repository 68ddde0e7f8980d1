-- top_provider_type: statement of the rows the report returns (DuckDB dialect).
SELECT provider_type, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM food_listings GROUP BY provider_type
ORDER BY total_quantity DESC NULLS LAST, provider_type ASC NULLS LAST
LIMIT 1
