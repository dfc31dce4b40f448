WITH parsed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, payload, j,
         json_type(j) AS top,
         json_type(j, '$.transaction_id') AS t_id,
         json_type(j, '$.user_id') AS t_user,
         json_type(j, '$.timestamp') AS t_ts,
         json_type(j, '$.amount') AS t_amount,
         json_extract_string(j, '$.timestamp') AS ts_text
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM card_txn_messages)),
checked AS (
  SELECT *,
    CASE WHEN t_ts = 'VARCHAR'
          AND regexp_full_match(ts_text, '(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,6})?')
         THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts_local
  FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN top IS NULL OR top <> 'OBJECT' THEN 'corrupt'
         WHEN t_id IS NULL OR t_id = 'NULL' OR t_user IS NULL OR t_user = 'NULL' OR t_ts IS NULL OR t_ts = 'NULL'
              OR t_amount IS NULL OR t_amount = 'NULL' OR t_id <> 'VARCHAR' OR t_user <> 'VARCHAR' THEN 'missing_field'
         WHEN t_amount NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'bad_amount'
         WHEN ts_local IS NULL THEN 'bad_time'
    END AS reason
  FROM checked), landed AS (
  SELECT * FROM (
    SELECT json_extract_string(j, '$.transaction_id') AS transaction_id,
           json_extract_string(j, '$.user_id') AS user_id,
           timezone('UTC', ts_local) AS "timestamp",
           CAST(json_extract(j, '$.amount') AS DECIMAL(18,2)) AS amount,
           json_extract_string(j, '$.merchant') AS merchant,
           json_extract_string(j, '$.location') AS location,
           CASE WHEN json_type(j, '$.card_present') = 'BOOLEAN' THEN CAST(json_extract(j, '$.card_present') AS BOOLEAN) END AS card_present,
           json_extract_string(j, '$.card_type') AS card_type,
           kafka_ts, kafka_partition, kafka_offset,
           row_number() OVER (PARTITION BY json_extract_string(j, '$.transaction_id')
                              ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1),
hs AS (SELECT user_id, count(*) AS transactions_last_30days,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount_last_30days,
       CAST(max(amount) AS DOUBLE) AS max_amount_last_30days,
       CAST(sum(amount) AS DOUBLE) AS total_amount_last_30days,
       count(*) FILTER (WHERE card_present = false) AS card_not_present_last_30days FROM cur GROUP BY user_id),
um AS (
  SELECT user_id, merchant, count(*) AS user_merchant_txn_count,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS user_merchant_avg_amount,
         CAST(max(amount) AS DOUBLE) AS user_merchant_max_amount
  FROM cur WHERE merchant IS NOT NULL GROUP BY user_id, merchant)
SELECT n.transaction_id, n.user_id, n."timestamp", n.amount, n.merchant, n.location, n.card_present, n.card_type,
       coalesce(p.risk_score, 0) AS risk_score, p.spending_pattern,
       coalesce(hs.transactions_last_30days, 0) AS transactions_last_30days,
       coalesce(hs.avg_amount_last_30days, 0) AS avg_amount_last_30days,
       coalesce(hs.max_amount_last_30days, 0) AS max_amount_last_30days,
       coalesce(hs.total_amount_last_30days, 0) AS total_amount_last_30days,
       coalesce(hs.card_not_present_last_30days, 0) AS card_not_present_last_30days,
       coalesce(um.user_merchant_txn_count, 0) AS user_merchant_txn_count,
       coalesce(um.user_merchant_avg_amount, 0) AS user_merchant_avg_amount,
       coalesce(um.user_merchant_max_amount, 0) AS user_merchant_max_amount,
       CAST(hour(timezone('UTC', n."timestamp")) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', n."timestamp")) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(timezone('UTC', n."timestamp")) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hs.avg_amount_last_30days IS NULL OR hs.avg_amount_last_30days = 0 THEN 1.0
            ELSE CAST(n.amount AS DOUBLE) / hs.avg_amount_last_30days END AS amount_vs_avg_ratio
FROM landed n
LEFT JOIN cardholders p ON n.user_id = p.user_id
LEFT JOIN hs ON n.user_id = hs.user_id
LEFT JOIN um ON n.user_id = um.user_id AND n.merchant = um.merchant
