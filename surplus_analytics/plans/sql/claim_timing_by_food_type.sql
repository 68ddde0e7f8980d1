-- claim_timing_by_food_type: statement of the rows the report returns (DuckDB dialect).
WITH pairs AS (
  SELECT f.food_type,
         CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) - CAST(coalesce(try_strptime(trim(c.timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(c.timestamp), '%Y-%m-%d'), try_strptime(trim(c.timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(c.timestamp), '%m/%d/%Y')) AS DATE) AS days
  FROM claims c JOIN food_listings f ON c.food_id = f.food_id
  WHERE c.status = 'Completed'
    AND coalesce(try_strptime(trim(c.timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(c.timestamp), '%Y-%m-%d'), try_strptime(trim(c.timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(c.timestamp), '%m/%d/%Y')) IS NOT NULL
    AND CAST(coalesce(try_strptime(trim(f.expiry_date), '%Y-%m-%d'), try_strptime(trim(f.expiry_date), '%m/%d/%Y')) AS DATE) IS NOT NULL
)
SELECT food_type, count(*) AS completed_claims,
       sign(sum(days)) * CAST((200 * CAST(abs(sum(days)) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_days_to_expiry,
       count(*) FILTER (WHERE days < 0) AS after_expiry
FROM pairs
GROUP BY food_type
