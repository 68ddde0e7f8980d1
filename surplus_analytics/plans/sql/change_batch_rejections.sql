-- change_batch_rejections: statement of the rows the job returns (DuckDB dialect).
SELECT 'provider_changes' AS batch, seq, 'null_key' AS rule FROM provider_changes WHERE provider_id IS NULL
UNION
SELECT 'provider_changes', seq, 'bad_id' FROM provider_changes WHERE provider_id < 1
UNION
SELECT 'provider_changes', seq, 'bad_domain' FROM provider_changes WHERE op IN ('insert', 'upsert') AND NOT (type IS NULL OR type IN (SELECT value FROM allowed_values WHERE column_name = 'provider_type'))
UNION
SELECT 'listing_changes', seq, 'null_key' FROM listing_changes WHERE food_id IS NULL
UNION
SELECT 'listing_changes', seq, 'bad_id' FROM listing_changes WHERE food_id < 1
UNION
SELECT 'listing_changes', seq, 'bad_domain' FROM listing_changes WHERE op IN ('insert', 'upsert') AND (NOT (provider_type IS NULL OR provider_type IN (SELECT value FROM allowed_values WHERE column_name = 'provider_type')) OR NOT (food_type IS NULL OR food_type IN (SELECT value FROM allowed_values WHERE column_name = 'food_type')) OR NOT (meal_type IS NULL OR meal_type IN (SELECT value FROM allowed_values WHERE column_name = 'meal_type')) OR coalesce(quantity < 0, false))
UNION
SELECT 'listing_changes', seq, 'unknown_reference' FROM listing_changes WHERE op IN ('insert', 'upsert') AND (provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL))
UNION
SELECT 'listing_changes', seq, 'bad_quantity' FROM listing_changes WHERE op = 'set_quantity' AND (quantity IS NULL OR quantity < 0)
UNION
SELECT 'claim_changes', seq, 'null_key' FROM claim_changes WHERE claim_id IS NULL
UNION
SELECT 'claim_changes', seq, 'bad_id' FROM claim_changes WHERE claim_id < 1
UNION
SELECT 'claim_changes', seq, 'bad_domain' FROM claim_changes WHERE op IN ('insert', 'upsert') AND NOT (status IS NULL OR status IN (SELECT value FROM allowed_values WHERE column_name = 'status'))
UNION
SELECT 'claim_changes', seq, 'unknown_reference' FROM claim_changes WHERE op IN ('insert', 'upsert') AND ((food_id IS NOT NULL AND food_id NOT IN (SELECT food_id FROM food_listings WHERE food_id IS NOT NULL)) OR (receiver_id IS NOT NULL AND receiver_id NOT IN (SELECT receiver_id FROM receivers WHERE receiver_id IS NOT NULL)))
UNION
SELECT 'receiver_deletions', seq, 'null_key' FROM receiver_deletions WHERE receiver_id IS NULL
UNION
SELECT 'receiver_deletions', seq, 'bad_id' FROM receiver_deletions WHERE receiver_id < 1
