WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), tot AS (SELECT user_id, count(amount) AS n, sum(amount) AS s FROM cur GROUP BY user_id),
lab AS (
  SELECT 'plain' AS scorer, CAST(CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END AS DOUBLE) AS score, CASE WHEN is_flagged_fraud THEN 1 ELSE 0 END AS label FROM cur
  UNION ALL
  SELECT 'additive',
         CAST(CASE WHEN coalesce(c.amount > 1000, false) AND coalesce(CASE WHEN t.s > 0 THEN c.amount * t.n > 5 * t.s WHEN t.s < 0 THEN c.amount * t.n < 5 * t.s ELSE false END, false) THEN 0.8
              WHEN coalesce(c.amount > 1000, false) THEN 0.4
              WHEN coalesce(CASE WHEN t.s > 0 THEN c.amount * t.n > 5 * t.s WHEN t.s < 0 THEN c.amount * t.n < 5 * t.s ELSE false END, false) THEN 0.5
              ELSE 0.1 END AS DOUBLE),
         CASE WHEN c.is_flagged_fraud THEN 1 ELSE 0 END
  FROM cur c LEFT JOIN tot t USING (user_id)),
c AS (
  SELECT scorer,
         count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn
  FROM lab GROUP BY scorer),
m AS (
  SELECT scorer, tp, fp, fn, tn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM c),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM m)
SELECT scorer, ((tp + fn) * f1_1 + (tn + fp) * f1_0) / (tp + fp + fn + tn) AS weighted_f1,
       p1 AS fraud_precision, r1 AS fraud_recall, f1_1 AS fraud_f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM f
