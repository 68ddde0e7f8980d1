-- daily_claims_by_status: statement of the rows the report returns (DuckDB dialect).
SELECT CAST(coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y')) AS DATE) AS claim_date, status, count(*) AS claims
FROM claims
WHERE coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y')) IS NOT NULL
GROUP BY 1, 2
