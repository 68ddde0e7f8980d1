-- insert_providers: statement of the rows the job returns (DuckDB dialect).
WITH accepted AS (
  SELECT * FROM provider_changes
  WHERE op = 'insert' AND provider_id >= 1 AND (type IS NULL OR type IN (SELECT value FROM allowed_values WHERE column_name = 'provider_type'))
    AND provider_id NOT IN (SELECT provider_id FROM providers)
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY seq) = 1
)
SELECT provider_id, name, type, address, city, contact FROM providers
UNION ALL
SELECT provider_id, name, type, address, city, contact FROM accepted
