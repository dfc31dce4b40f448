WITH latest AS (
  SELECT transaction_id,
         arg_max_null(review_id, (reviewed_at, review_id)) AS review_id,
         max(reviewed_at) AS reviewed_at,
         arg_max_null(reviewer, (reviewed_at, review_id)) AS reviewer,
         arg_max_null(review_notes, (reviewed_at, review_id)) AS review_notes,
         arg_max_null(is_confirmed_fraud, (reviewed_at, review_id)) FILTER (WHERE is_confirmed_fraud IS NOT NULL) AS verdict,
         count(*) AS review_count
  FROM txn_reviews GROUP BY transaction_id) SELECT * FROM latest
