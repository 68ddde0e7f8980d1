-- fulfilment_rate_by_provider_type: statement of the rows the report returns (DuckDB dialect).
SELECT f.provider_type, count(*) AS claims,
       count(*) FILTER (WHERE c.status = 'Completed') AS completed,
       CAST((20000 * CAST(count(*) FILTER (WHERE c.status = 'Completed') AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS completed_pct
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
GROUP BY f.provider_type
