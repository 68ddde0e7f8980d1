-- update_provider_city: statement of the rows the job returns (DuckDB dialect).
WITH latest AS (
  SELECT provider_id, city FROM provider_changes
  WHERE op = 'set_city' AND provider_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY seq DESC) = 1
)
SELECT p.provider_id, p.name, p.type, p.address,
       CASE WHEN l.provider_id IS NOT NULL THEN l.city ELSE p.city END AS city, p.contact
FROM providers p LEFT JOIN latest l ON p.provider_id = l.provider_id
