-- stream_claim_status_counts: statement of the final rows once every claim has arrived (DuckDB dialect).
SELECT status, count(*) AS claims FROM claims GROUP BY status
