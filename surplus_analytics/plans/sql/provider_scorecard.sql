-- provider_scorecard: statement of the rows the report returns (DuckDB dialect).
SELECT p.provider_id, p.name,
  (SELECT count(*) FROM food_listings f WHERE f.provider_id = p.provider_id) AS listings,
  (SELECT CAST(sum(f.quantity) AS BIGINT) FROM food_listings f WHERE f.provider_id = p.provider_id) AS total_quantity,
  (SELECT count(*) FROM food_listings f JOIN claims c ON c.food_id = f.food_id
    WHERE f.provider_id = p.provider_id) AS claims,
  (SELECT count(*) FROM food_listings f JOIN claims c ON c.food_id = f.food_id
    WHERE f.provider_id = p.provider_id AND c.status = 'Completed') AS completed_claims,
  (SELECT CAST(sum(f.quantity) AS BIGINT) FROM food_listings f
    WHERE f.provider_id = p.provider_id AND CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) < DATE '2024-07-01'
      AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.food_id = f.food_id)) AS wasted_quantity
FROM providers p
