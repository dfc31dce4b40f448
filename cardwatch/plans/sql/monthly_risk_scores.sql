WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS DATE) AS month FROM card_txn_history), known AS (
  SELECT month, transaction_id, arg_max(user_id, ingested_at) AS user_id, arg_max(coalesce(is_flagged_fraud, false), ingested_at) AS fraud
  FROM months JOIN card_txn_history
    ON (timestamp AT TIME ZONE 'UTC') < month AND (ingested_at AT TIME ZONE 'UTC') < month
  GROUP BY month, transaction_id), counts AS (
  SELECT month, user_id, count(*) AS transactions, count_if(fraud) AS frauds FROM known GROUP BY month, user_id),
-- Simpson's rule on 2,000 intervals.
points AS (
  SELECT i / 2000.0::DOUBLE AS r, CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS weight FROM range(2001) AS t(i)), likelihoods AS (
  SELECT transactions, frauds, r, weight, frauds * ln(0.005 + 0.01 * r) + (transactions - frauds) * ln(0.995 - 0.01 * r) AS l
  FROM (SELECT DISTINCT transactions, frauds FROM counts), points), scaled AS (
  SELECT *, weight * exp(l - max(l) OVER (PARTITION BY transactions, frauds)) AS share FROM likelihoods), scores AS (
  SELECT transactions, frauds, sum(r * share) / sum(share) AS risk_score FROM scaled GROUP BY transactions, frauds)
SELECT month, user_id, transactions, frauds, risk_score FROM counts JOIN scores USING (transactions, frauds)
