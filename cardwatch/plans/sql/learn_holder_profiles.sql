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
  FROM counted), taught AS (
  SELECT * FROM cur WHERE is_flagged_fraud IS NOT TRUE),
totals AS (
  SELECT user_id, count(*) AS total,
         CASE WHEN count(amount) = 0 THEN NULL
              WHEN count(*) FILTER (WHERE amount <= 100) >= 0.9 * count(amount) THEN 'low'
              WHEN count(*) FILTER (WHERE amount <= 500) >= 0.9 * count(amount) THEN 'medium'
              ELSE 'high' END AS spending_pattern
  FROM taught GROUP BY user_id),
used AS (
  SELECT user_id, kind, name, count(*) AS n
  FROM (SELECT user_id, 'merchant' AS kind, merchant AS spelling FROM taught UNION ALL SELECT user_id, 'location', location FROM taught)
  JOIN directory USING (kind, spelling) GROUP BY user_id, kind, name),
lists AS (
  SELECT user_id, list(name ORDER BY n DESC, name) FILTER (WHERE kind = 'merchant') AS merchants,
         list(name ORDER BY n DESC, name) FILTER (WHERE kind = 'location') AS locations
  FROM used JOIN totals USING (user_id) WHERE n * 20 >= total GROUP BY user_id)
SELECT user_id, user_id IN (SELECT user_id FROM cardholders) AS has_profile, spending_pattern,
       coalesce(merchants[1:8], []) AS usual_merchants, coalesce(locations[1:3], []) AS usual_locations
FROM (SELECT DISTINCT user_id FROM cur) LEFT JOIN totals USING (user_id) LEFT JOIN lists USING (user_id)
