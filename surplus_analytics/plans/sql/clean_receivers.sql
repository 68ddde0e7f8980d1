-- clean_receivers: statement of the rows the job returns (DuckDB dialect).
SELECT receiver_id, name, type, city, regexp_replace(contact, '[^0-9x+]', '', 'g') AS contact FROM receivers
