-- receiver_claim_summary: statement of the rows the report returns (DuckDB dialect).
WITH c AS (
  SELECT receiver_id, count(*) AS n,
         count(*) FILTER (WHERE status = 'Pending') AS p,
         count(*) FILTER (WHERE status = 'Completed') AS k,
         count(*) FILTER (WHERE status = 'Cancelled') AS x,
         min(coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y'))) AS first_at,
         max(coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y'))) AS last_at
  FROM claims GROUP BY receiver_id
)
SELECT r.receiver_id, r.name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS claims,
       CAST(coalesce(c.p, 0) AS BIGINT) AS pending,
       CAST(coalesce(c.k, 0) AS BIGINT) AS completed,
       CAST(coalesce(c.x, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(c.n - c.p - c.k - c.x, 0) AS BIGINT) AS other_status,
       c.first_at AS first_claim_at,
       c.last_at AS last_claim_at
FROM receivers r LEFT JOIN c ON c.receiver_id = r.receiver_id
