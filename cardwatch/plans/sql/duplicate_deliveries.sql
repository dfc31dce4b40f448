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
  FROM checked), acc AS (
  SELECT json_extract_string(j, '$.transaction_id') AS transaction_id, payload, kafka_ts
  FROM classified WHERE reason IS NULL),
per AS (
  SELECT transaction_id, count(*) AS deliveries, count(DISTINCT payload) AS distinct_payloads,
         min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
  FROM acc GROUP BY transaction_id),
hist AS (SELECT DISTINCT transaction_id FROM card_txn_history)
SELECT per.*, hist.transaction_id IS NOT NULL AS in_history
FROM per LEFT JOIN hist USING (transaction_id)
WHERE deliveries >= 2 OR hist.transaction_id IS NOT NULL
