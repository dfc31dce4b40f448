WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), t AS (
  SELECT coalesce(lower(spending_pattern), '<none>') AS grp, amount, coalesce(is_flagged_fraud, false) AS fraud,
         ('0x' || substr(md5('42:' || transaction_id), 1, 8))::UBIGINT % 100 < 80 AS train
  FROM cur LEFT JOIN cardholders USING (user_id)), totals AS (
  SELECT grp, count_if(fraud) AS frauds FROM t WHERE train GROUP BY grp), above AS (
  SELECT DISTINCT grp, amount,
         count(*) OVER w - count(*) OVER same AS alerts, count_if(fraud) OVER w - count_if(fraud) OVER same AS hits
  FROM t WHERE train AND amount IS NOT NULL
  WINDOW w AS (PARTITION BY grp ORDER BY amount DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         same AS (PARTITION BY grp, amount)), limits AS (
  SELECT grp, amount AS amount_limit FROM above JOIN totals USING (grp)
  QUALIFY row_number() OVER (PARTITION BY grp ORDER BY CASE WHEN alerts + frauds = 0 THEN 0 ELSE 2.0::DOUBLE * hits / (alerts + frauds) END DESC, amount DESC) = 1),
tested AS (
  SELECT grp, amount_limit, count_if(NOT train) AS test_rows, count_if(NOT train AND fraud) AS frauds,
         count_if(NOT train AND amount > amount_limit) AS alerts, count_if(NOT train AND fraud AND amount > amount_limit) AS hits,
         count_if(NOT train AND amount > 1000) AS alerts_1000, count_if(NOT train AND fraud AND amount > 1000) AS hits_1000
  FROM t JOIN limits USING (grp) GROUP BY grp, amount_limit)
SELECT nullif(grp, '<none>') AS spending_pattern, amount_limit, test_rows, frauds, alerts, hits,
       CASE WHEN alerts + frauds = 0 THEN 0 ELSE 2.0::DOUBLE * hits / (alerts + frauds) END AS f1,
       CASE WHEN alerts_1000 + frauds = 0 THEN 0 ELSE 2.0::DOUBLE * hits_1000 / (alerts_1000 + frauds) END AS f1_at_1000
FROM tested
