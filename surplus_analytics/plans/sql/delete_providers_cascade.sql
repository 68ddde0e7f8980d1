-- delete_providers_cascade: statement of the rows the job returns (DuckDB dialect).
WITH named AS (
  SELECT DISTINCT provider_id FROM provider_changes JOIN providers USING (provider_id) WHERE op = 'delete'
), removed_lots AS (
  SELECT food_id FROM food_listings WHERE provider_id IN (SELECT provider_id FROM named)
)
SELECT 'providers' AS table_name, provider_id AS key_value FROM providers
WHERE provider_id NOT IN (SELECT provider_id FROM named)
UNION ALL
SELECT 'food_listings', food_id FROM food_listings
WHERE provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM named)
UNION ALL
SELECT 'claims', claim_id FROM claims
WHERE food_id IS NULL OR food_id NOT IN (SELECT food_id FROM removed_lots WHERE food_id IS NOT NULL)
