-- receiver_reach: statement of the rows the report returns (DuckDB dialect).
WITH received AS (
  SELECT DISTINCT receiver_id, food_id, CAST(date_trunc('month', coalesce(
      try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%d'),
      try_strptime(trim(timestamp), '%m/%d/%Y %H:%M'), try_strptime(trim(timestamp), '%m/%d/%Y'))) AS DATE) AS month
  FROM claims WHERE status = 'Completed' AND receiver_id IN (SELECT receiver_id FROM receivers)
), sourced AS (
  SELECT DISTINCT receiver_id, month, food_id, provider_id
  FROM received JOIN food_listings USING (food_id)
  WHERE month IS NOT NULL AND provider_id IN (SELECT provider_id FROM providers)
), each_provider AS (
  SELECT receiver_id, month, provider_id, count(*) AS n FROM sourced GROUP BY ALL
)
SELECT receiver_id, month,
       (SELECT count(DISTINCT s.food_id) FROM sourced s WHERE s.receiver_id = e.receiver_id AND s.month = e.month) AS lots,
       count(*) AS providers, max(n) AS main_provider_lots
FROM each_provider e GROUP BY receiver_id, month
