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
s AS (SELECT DISTINCT scorer, score FROM lab)
SELECT s.scorer, s.score AS threshold,
       count(*) AS alerted, count(*) FILTER (WHERE l.label = 1) AS true_alerts,
       (count(*) FILTER (WHERE l.label = 1)) / count(*) AS precision,
       CASE WHEN (SELECT count(*) FROM lab x WHERE x.scorer = s.scorer AND x.label = 1) > 0
            THEN (count(*) FILTER (WHERE l.label = 1)) / (SELECT count(*) FROM lab x WHERE x.scorer = s.scorer AND x.label = 1) END AS recall
FROM s JOIN lab l ON l.scorer = s.scorer AND l.score >= s.score
GROUP BY s.scorer, s.score
