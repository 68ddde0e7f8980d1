-- delete_listings: statement of the rows the job returns (DuckDB dialect).
WITH named AS (
  SELECT DISTINCT food_id FROM listing_changes JOIN food_listings USING (food_id) WHERE op = 'delete'
)
SELECT 'food_listings' AS table_name, food_id AS key_value FROM food_listings
WHERE food_id NOT IN (SELECT food_id FROM named)
UNION ALL
SELECT 'claims', claim_id FROM claims
WHERE food_id IS NULL OR food_id NOT IN (SELECT food_id FROM named)
