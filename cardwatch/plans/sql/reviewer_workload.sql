SELECT reviewer, CAST(timezone('UTC', reviewed_at) AS DATE) AS day, count(*) AS reviews,
       count(DISTINCT transaction_id) AS transactions, count(is_confirmed_fraud) AS decided,
       count(*) FILTER (WHERE is_confirmed_fraud) AS confirmed
FROM txn_reviews GROUP BY ALL
