-- top_city_by_listings: statement of the rows the report returns (DuckDB dialect).
SELECT location AS city, count(*) AS listings_count
FROM food_listings GROUP BY location
ORDER BY listings_count DESC, city ASC NULLS LAST
LIMIT 1
