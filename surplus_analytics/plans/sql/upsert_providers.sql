-- upsert_providers: statement of the rows the job returns (DuckDB dialect).
WITH latest AS (
  SELECT * FROM provider_changes
  WHERE op = 'upsert' AND provider_id >= 1 AND (type IS NULL OR type IN (SELECT value FROM allowed_values WHERE column_name = 'provider_type'))
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY seq DESC) = 1
)
SELECT provider_id, name, type, address, city, contact FROM providers WHERE provider_id NOT IN (SELECT provider_id FROM latest)
UNION ALL
SELECT provider_id, name, type, address, city, contact FROM latest
