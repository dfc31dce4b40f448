WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1),
t AS (
  SELECT c.card_type, c.merchant, c.location, p.spending_pattern
  FROM cur c LEFT JOIN cardholders p USING (user_id)
  WHERE ('0x' || substr(md5('42:' || c.transaction_id), 1, 8))::UBIGINT % 100 < 80),
long AS (
  SELECT 'card_type' AS column_name, card_type AS category FROM t
  UNION ALL SELECT 'merchant', merchant FROM t
  UNION ALL SELECT 'location', location FROM t
  UNION ALL SELECT 'spending_pattern', spending_pattern FROM t),
counts AS (SELECT column_name, category, count(*) AS frequency FROM long GROUP BY ALL),
seen AS (
  SELECT column_name, category, frequency,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1 AS INTEGER) AS category_index
  FROM counts WHERE category IS NOT NULL),
cols AS (SELECT * FROM (VALUES ('card_type'), ('merchant'), ('location'), ('spending_pattern')) v(column_name))
SELECT * FROM seen
UNION ALL
SELECT c.column_name, CAST(NULL AS VARCHAR) AS category,
       coalesce((SELECT x.frequency FROM counts x WHERE x.column_name = c.column_name AND x.category IS NULL), 0) AS frequency,
       CAST((SELECT count(*) FROM seen s WHERE s.column_name = c.column_name) AS INTEGER) AS category_index
FROM cols c
