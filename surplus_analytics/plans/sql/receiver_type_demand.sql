-- receiver_type_demand: statement of the rows the report returns (DuckDB dialect).
WITH per_receiver AS (
  SELECT receiver_id, count(*) AS n, count(*) FILTER (WHERE status = 'Completed') AS k
  FROM claims WHERE receiver_id IS NOT NULL GROUP BY receiver_id
)
SELECT r.type, count(*) AS receivers,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS claims,
       CAST(coalesce(sum(p.k), 0) AS BIGINT) AS completed,
       CASE WHEN coalesce(sum(p.n), 0) = 0 THEN NULL
            ELSE CAST((20000 * CAST(coalesce(sum(p.k), 0) AS HUGEINT) + sum(p.n)) // (2 * sum(p.n)) AS DOUBLE) / 100
       END AS completed_pct
FROM receivers r LEFT JOIN per_receiver p ON p.receiver_id = r.receiver_id
GROUP BY r.type
ORDER BY claims DESC, r.type ASC NULLS LAST
