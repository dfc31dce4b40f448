WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), marked AS (
  SELECT c.*, p.user_id IS NULL AS orphan FROM cur c LEFT JOIN (SELECT user_id FROM cardholders) p USING (user_id))
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) FILTER (WHERE orphan) AS transactions,
       count(DISTINCT user_id) FILTER (WHERE orphan) AS holders,
       CAST(sum(amount) FILTER (WHERE orphan) AS DOUBLE) AS total_amount,
       (count(*) FILTER (WHERE orphan)) / count(*) AS share
FROM marked GROUP BY ALL HAVING count(*) FILTER (WHERE orphan) > 0
