-- delete_receivers: statement of the rows the job returns (DuckDB dialect).
WITH named AS (
  SELECT DISTINCT receiver_id FROM receiver_deletions WHERE receiver_id IS NOT NULL
)
SELECT 'receivers' AS table_name, receiver_id AS key_value FROM receivers
WHERE receiver_id NOT IN (SELECT receiver_id FROM named)
UNION ALL
SELECT 'claims', claim_id FROM claims
WHERE receiver_id IS NULL OR receiver_id NOT IN (SELECT receiver_id FROM named)
