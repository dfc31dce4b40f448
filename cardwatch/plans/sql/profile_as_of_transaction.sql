WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), eff AS (
  SELECT c.transaction_id, c.user_id, c."timestamp",
         arg_max_null(u.spending_pattern, (u.changed_at, u.change_seq)) AS spending_pattern,
         arg_max_null(u.usual_merchants, (u.changed_at, u.change_seq)) AS usual_merchants,
         arg_max_null(u.usual_locations, (u.changed_at, u.change_seq)) AS usual_locations,
         arg_max_null(u.card_type, (u.changed_at, u.change_seq)) AS card_type,
         arg_max_null(u.risk_score, (u.changed_at, u.change_seq)) AS risk_score,
         count(u.user_id) AS n
  FROM cur c LEFT JOIN cardholder_updates u ON c.user_id = u.user_id AND u.changed_at <= c."timestamp"
  GROUP BY c.transaction_id, c.user_id, c."timestamp")
SELECT e.transaction_id, e.user_id, e."timestamp",
       CASE WHEN e.n > 0 THEN 'update' WHEN p.user_id IS NOT NULL THEN 'snapshot' END AS profile_source,
       CASE WHEN e.n > 0 THEN e.spending_pattern ELSE p.spending_pattern END AS spending_pattern,
       CASE WHEN e.n > 0 THEN e.usual_merchants ELSE p.usual_merchants END AS usual_merchants,
       CASE WHEN e.n > 0 THEN e.usual_locations ELSE p.usual_locations END AS usual_locations,
       CASE WHEN e.n > 0 THEN e.card_type ELSE p.card_type END AS card_type,
       CASE WHEN e.n > 0 THEN e.risk_score ELSE p.risk_score END AS risk_score
FROM eff e LEFT JOIN cardholders p ON e.user_id = p.user_id
