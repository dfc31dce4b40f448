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
  FROM counted)
SELECT * FROM directory
