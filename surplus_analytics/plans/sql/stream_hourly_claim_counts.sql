-- stream_hourly_claim_counts: statement of the final rows once every claim has arrived (DuckDB dialect).
SELECT CAST(date_trunc('hour', coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y'))) AS TIMESTAMP) AS window_start, count(*) AS claims,
       count(*) FILTER (WHERE status = 'Completed') AS completed
FROM claims
WHERE coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'), try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y')) IS NOT NULL
GROUP BY 1
