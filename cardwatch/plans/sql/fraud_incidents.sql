WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), frauds AS (
  SELECT transaction_id, timestamp, user_id, amount,
         trim(regexp_replace(lower(nfc_normalize(merchant)), '\s+', ' ', 'g')) AS merchant,
         trim(regexp_replace(lower(nfc_normalize(location)), '\s+', ' ', 'g')) AS location
  FROM cur WHERE is_flagged_fraud), links AS (
  SELECT a.transaction_id AS a, b.transaction_id AS b FROM frauds a JOIN frauds b
    ON a.user_id = b.user_id AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 86400000000
  UNION
  SELECT a.transaction_id, b.transaction_id FROM frauds a JOIN frauds b
    ON a.merchant = b.merchant AND a.location = b.location AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 86400000000),
reached AS (
  SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a), firsts AS (
  SELECT a AS transaction_id, arg_min(b, (f.timestamp, b)) AS first_transaction_id
  FROM reached JOIN frauds f ON f.transaction_id = b GROUP BY a)
SELECT first_transaction_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS frauds,
       count(DISTINCT user_id) AS holders, CAST(sum(amount) AS DOUBLE) AS amount
FROM frauds JOIN firsts USING (transaction_id) GROUP BY first_transaction_id
