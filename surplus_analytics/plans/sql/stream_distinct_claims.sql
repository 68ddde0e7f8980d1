-- stream_distinct_claims: statement of the final rows once every claim has arrived (DuckDB dialect).
SELECT DISTINCT claim_id, food_id, receiver_id, status, timestamp FROM claims
