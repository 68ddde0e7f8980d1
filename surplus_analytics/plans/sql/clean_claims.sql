-- clean_claims: statement of the rows the job returns (DuckDB dialect).
SELECT claim_id, food_id, receiver_id, status, CAST(coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y')) AS TIMESTAMP) AS timestamp FROM claims
