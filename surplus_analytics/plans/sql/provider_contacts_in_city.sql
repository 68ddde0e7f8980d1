-- provider_contacts_in_city: statement of the rows the report returns (DuckDB dialect).
WITH busiest AS (
  SELECT city FROM providers WHERE city IS NOT NULL
  GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1
)
SELECT name, contact FROM providers WHERE city = (SELECT city FROM busiest)
