-- contacts_in_view: statement of the rows the report returns (DuckDB dialect).
SELECT DISTINCT p.name AS provider_name, p.contact AS provider_contact
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
