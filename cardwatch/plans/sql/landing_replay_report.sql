SELECT transaction_id, count(*) AS landings, count(DISTINCT ingested_at) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (coalesce(CAST(is_flagged_fraud AS INT), -1), coalesce(CAST(is_confirmed_fraud AS INT), -1))) > 1 AS labels_changed
FROM card_txn_history GROUP BY transaction_id HAVING count(*) > 1
