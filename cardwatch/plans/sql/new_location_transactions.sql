WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), firsts AS (
  SELECT user_id, location, arg_min(transaction_id, ("timestamp", transaction_id)) AS tid,
         min(("timestamp", transaction_id)) AS k
  FROM cur WHERE location IS NOT NULL GROUP BY user_id, location),
opening AS (SELECT user_id, min(("timestamp", transaction_id)) AS o FROM cur GROUP BY user_id),
marked AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.user_id ORDER BY f.k) - 1 AS known_locations
  FROM firsts f)
SELECT c.transaction_id, c.user_id, c."timestamp", c.location, c.amount, m.known_locations
FROM marked m JOIN opening o USING (user_id) JOIN cur c ON c.transaction_id = m.tid
WHERE m.k <> o.o
