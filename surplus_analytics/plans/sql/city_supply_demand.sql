-- city_supply_demand: statement of the rows the report returns (DuckDB dialect).
WITH cities AS (
  SELECT city FROM providers WHERE city IS NOT NULL
  UNION SELECT city FROM receivers WHERE city IS NOT NULL
  UNION SELECT location FROM food_listings WHERE location IS NOT NULL
), p AS (SELECT city, count(*) AS n FROM providers GROUP BY city
), r AS (SELECT city, count(*) AS n FROM receivers GROUP BY city
), l AS (SELECT location AS city, count(*) AS n, sum(quantity) AS q FROM food_listings GROUP BY location
), c AS (
  SELECT f.location AS city, count(*) AS n, count(*) FILTER (WHERE c.status = 'Completed') AS k
  FROM claims c JOIN food_listings f ON c.food_id = f.food_id GROUP BY f.location
)
SELECT cities.city,
       CAST(coalesce(p.n, 0) AS BIGINT) AS providers,
       CAST(coalesce(r.n, 0) AS BIGINT) AS receivers,
       CAST(coalesce(l.n, 0) AS BIGINT) AS listings,
       CAST(l.q AS BIGINT) AS listed_quantity,
       CAST(coalesce(c.n, 0) AS BIGINT) AS claims,
       CAST(coalesce(c.k, 0) AS BIGINT) AS completed_claims
FROM cities
LEFT JOIN p ON p.city = cities.city
LEFT JOIN r ON r.city = cities.city
LEFT JOIN l ON l.city = cities.city
LEFT JOIN c ON c.city = cities.city
