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
    FROM classified WHERE reason IS NULL) WHERE rn = 1)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us("timestamp") > 3600000000) AS late_transactions,
       max(epoch_us(kafka_ts) - epoch_us("timestamp")) / 1000000.0 AS max_lag_seconds
FROM landed GROUP BY ALL
