-- preview_rows: statement of the rows the job returns (DuckDB dialect).
SELECT * FROM claims
ORDER BY claim_id ASC NULLS FIRST, food_id ASC NULLS FIRST, receiver_id ASC NULLS FIRST,
         status ASC NULLS FIRST, timestamp ASC NULLS FIRST
LIMIT 5
