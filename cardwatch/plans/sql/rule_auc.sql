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
w AS (
  SELECT p0.scorer, sum(p0.c * n0.c * CASE WHEN p0.score > n0.score THEN 1.0 WHEN p0.score = n0.score THEN 0.5 ELSE 0 END) AS wins
  FROM (SELECT scorer, score, count(*) AS c FROM lab WHERE label = 1 GROUP BY ALL) p0
  JOIN (SELECT scorer, score, count(*) AS c FROM lab WHERE label = 0 GROUP BY ALL) n0 ON p0.scorer = n0.scorer
  GROUP BY p0.scorer),
tots AS (SELECT scorer, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM lab GROUP BY scorer)
SELECT t.scorer, t.positives, t.negatives,
       CASE WHEN t.positives > 0 AND t.negatives > 0 THEN CAST(w.wins AS DOUBLE) / (t.positives * t.negatives) END AS auc
FROM tots t LEFT JOIN w USING (scorer)
