WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), s AS (SELECT *, CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END AS score FROM cur)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE score > 0.5) AS alerts,
       (count(*) FILTER (WHERE score > 0.5)) / count(*) AS alert_rate,
       count(*) FILTER (WHERE is_flagged_fraud) AS flagged,
       count(*) FILTER (WHERE is_flagged_fraud AND score > 0.5) AS flagged_alerts
FROM s GROUP BY ALL
