-- clean_providers: statement of the rows the job returns (DuckDB dialect).
SELECT provider_id, name, type, address, city, regexp_replace(contact, '[^0-9x+]', '', 'g') AS contact FROM providers
