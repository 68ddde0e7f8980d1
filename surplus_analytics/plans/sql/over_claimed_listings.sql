-- over_claimed_listings: statement of the rows the report returns (DuckDB dialect).
SELECT food_id, count(DISTINCT claim_id) AS completed_claims
FROM claims
WHERE status = 'Completed' AND food_id IS NOT NULL
GROUP BY food_id
HAVING count(DISTINCT claim_id) >= 2
ORDER BY completed_claims DESC, food_id ASC
