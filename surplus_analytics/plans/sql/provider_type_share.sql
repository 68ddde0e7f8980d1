-- provider_type_share: statement of the rows the report returns (DuckDB dialect).
WITH groups AS (
  SELECT provider_type, sum(quantity) AS q FROM food_listings GROUP BY provider_type
), whole AS (
  SELECT sum(quantity) AS s FROM food_listings
)
SELECT provider_type, CAST(q AS BIGINT) AS total_quantity,
       CASE WHEN q IS NULL OR s IS NULL OR s = 0 THEN NULL
            ELSE sign(q) * sign(s) * CAST((20000 * CAST(abs(q) AS HUGEINT) + abs(s)) // (2 * abs(s)) AS DOUBLE) / 100
       END AS percentage
FROM groups, whole
