WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), tot AS (
  SELECT user_id, count(amount) AS n, sum(amount) AS s FROM cur GROUP BY user_id),
scored AS (
  SELECT c.*, CAST(t.s AS DOUBLE) / t.n AS hist_avg,
         CASE WHEN t.s IS NULL OR t.s = 0 THEN 1.0 ELSE CAST(c.amount AS DOUBLE) / (CAST(t.s AS DOUBLE) / t.n) END AS ratio,
         coalesce(c.amount > 1000, false) AS hi,
         coalesce(CASE WHEN t.s > 0 THEN c.amount * t.n > 5 * t.s WHEN t.s < 0 THEN c.amount * t.n < 5 * t.s ELSE false END, false) AS rx
  FROM cur c LEFT JOIN tot t USING (user_id)),
additive AS (
  SELECT *, CASE WHEN hi AND rx THEN 0.8 WHEN hi THEN 0.4 WHEN rx THEN 0.5 ELSE 0.1 END::DOUBLE AS score FROM scored)
SELECT transaction_id, user_id, "timestamp", amount, hist_avg, ratio, score
FROM additive WHERE score > 0.5
