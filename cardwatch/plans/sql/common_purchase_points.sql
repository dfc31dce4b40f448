WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), counted AS (
  SELECT kind, spelling, count(*) AS transactions, trim(regexp_replace(lower(nfc_normalize(spelling)), '\s+', ' ', 'g')) AS folded
  FROM (SELECT 'merchant' AS kind, merchant AS spelling FROM cur UNION ALL SELECT 'location', location FROM cur)
  WHERE spelling IS NOT NULL GROUP BY kind, spelling),
directory AS (
  SELECT kind, spelling, first_value(spelling) OVER (PARTITION BY kind, folded ORDER BY transactions DESC, spelling) AS name,
         transactions, CAST(sum(transactions) OVER (PARTITION BY kind, folded) AS BIGINT) AS name_transactions
  FROM counted), victims AS (
  SELECT user_id, min("timestamp") AS t FROM cur WHERE is_flagged_fraud GROUP BY user_id),
visits AS (
  SELECT d.name AS merchant, c.user_id, c."timestamp" >= v.t - INTERVAL 30 DAY AND c."timestamp" < v.t AS hit
  FROM cur c JOIN directory d ON d.kind = 'merchant' AND d.spelling = c.merchant LEFT JOIN victims v USING (user_id)
  WHERE c.is_flagged_fraud IS NOT TRUE),
points AS (
  SELECT merchant, count(DISTINCT user_id) FILTER (WHERE hit) AS victims, count(DISTINCT user_id) AS holders
  FROM visits GROUP BY merchant)
SELECT merchant, victims, holders, victims / holders AS victim_share,
       victims / holders / ((SELECT count(*) FROM victims) / (SELECT count(DISTINCT user_id) FROM cur)) AS lift
FROM points WHERE victims > 0
