WITH win AS (
  SELECT user_id,
         arg_max_null(name, (changed_at, change_seq)) AS name,
         arg_max_null(spending_pattern, (changed_at, change_seq)) AS spending_pattern,
         arg_max_null(usual_merchants, (changed_at, change_seq)) AS usual_merchants,
         arg_max_null(usual_locations, (changed_at, change_seq)) AS usual_locations,
         arg_max_null(card_type, (changed_at, change_seq)) AS card_type,
         arg_max_null(risk_score, (changed_at, change_seq)) AS risk_score,
         max(changed_at) AS changed_at
  FROM cardholder_updates GROUP BY user_id)
SELECT coalesce(p.user_id, w.user_id) AS user_id,
       CASE WHEN w.user_id IS NOT NULL THEN w.name ELSE p.name END AS name,
       CASE WHEN w.user_id IS NOT NULL THEN w.spending_pattern ELSE p.spending_pattern END AS spending_pattern,
       CASE WHEN w.user_id IS NOT NULL THEN w.usual_merchants ELSE p.usual_merchants END AS usual_merchants,
       CASE WHEN w.user_id IS NOT NULL THEN w.usual_locations ELSE p.usual_locations END AS usual_locations,
       CASE WHEN w.user_id IS NOT NULL THEN w.card_type ELSE p.card_type END AS card_type,
       CASE WHEN w.user_id IS NOT NULL THEN w.risk_score ELSE p.risk_score END AS risk_score,
       p.created_at,
       CASE WHEN w.user_id IS NOT NULL THEN w.changed_at ELSE p.last_updated END AS last_updated
FROM cardholders p FULL OUTER JOIN win w ON p.user_id = w.user_id
