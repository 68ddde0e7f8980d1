-- implausible_quantities: statement of the rows the report returns (DuckDB dialect).
WITH quartiles AS (
  SELECT food_name, quantile_cont(quantity::DOUBLE, 0.25) AS p25, quantile_cont(quantity::DOUBLE, 0.75) AS p75
  FROM food_listings GROUP BY food_name
), usual AS (
  SELECT food_name, p25 - 3 * (p75 - p25) AS usual_min, p75 + 3 * (p75 - p25) AS usual_max FROM quartiles
)
SELECT l.food_id, l.food_name, l.provider_id, l.quantity, u.usual_min, u.usual_max
FROM food_listings l JOIN usual u ON l.food_name IS NOT DISTINCT FROM u.food_name
WHERE l.quantity < u.usual_min OR l.quantity > u.usual_max
