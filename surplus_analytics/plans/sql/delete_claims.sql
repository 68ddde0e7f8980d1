-- delete_claims: statement of the rows the job returns (DuckDB dialect).
SELECT claim_id, food_id, receiver_id, status, timestamp FROM claims
WHERE claim_id NOT IN (SELECT claim_id FROM claim_changes WHERE op = 'delete' AND claim_id IS NOT NULL)
