-- delete_providers_restrict: statement of the rows the job returns (DuckDB dialect).
WITH named AS (
  SELECT DISTINCT provider_id FROM provider_changes WHERE op = 'delete' AND provider_id IS NOT NULL
)
SELECT n.provider_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = n.provider_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM food_listings f WHERE f.provider_id = n.provider_id) THEN 'refused'
            ELSE 'deleted' END AS outcome
FROM named n
