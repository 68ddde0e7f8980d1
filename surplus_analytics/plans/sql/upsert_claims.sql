-- upsert_claims: statement of the rows the job returns (DuckDB dialect).
WITH latest AS (
  SELECT * FROM claim_changes
  WHERE op = 'upsert' AND claim_id >= 1
    AND (food_id IS NULL OR food_id IN (SELECT food_id FROM food_listings WHERE food_id IS NOT NULL))
    AND (receiver_id IS NULL OR receiver_id IN (SELECT receiver_id FROM receivers WHERE receiver_id IS NOT NULL))
    AND (status IS NULL OR status IN (SELECT value FROM allowed_values WHERE column_name = 'status'))
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY seq DESC) = 1
)
SELECT claim_id, food_id, receiver_id, status, timestamp FROM claims WHERE claim_id NOT IN (SELECT claim_id FROM latest)
UNION ALL
SELECT claim_id, food_id, receiver_id, status, timestamp FROM latest
