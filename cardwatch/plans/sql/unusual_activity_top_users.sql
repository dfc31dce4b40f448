WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), per AS (
  SELECT c.user_id,
         count(*) FILTER (WHERE (c.location IS NOT NULL AND p.usual_locations IS NOT NULL
                                 AND NOT coalesce(list_contains(p.usual_locations, c.location), false))
                             OR (c.merchant IS NOT NULL AND p.usual_merchants IS NOT NULL
                                 AND NOT coalesce(list_contains(p.usual_merchants, c.merchant), false))) AS unusual_transactions,
         count(*) AS transactions
  FROM cur c JOIN cardholders p USING (user_id) GROUP BY c.user_id)
SELECT CAST(row_number() OVER (ORDER BY unusual_transactions DESC, user_id) AS INTEGER) AS rank,
       user_id, unusual_transactions, transactions,
       unusual_transactions / transactions AS unusual_share
FROM per QUALIFY rank <= 100
