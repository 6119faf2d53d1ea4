-- Deposits earlier than the greatest timestamp of the same key's earlier deposits.
WITH records AS (SELECT DISTINCT ON (_partition, _offset) * FROM money_transactions),
deposits AS (
  SELECT key, _partition, _offset, timestamp,
         max(timestamp) OVER (PARTITION BY key ORDER BY _partition, _offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM records
  WHERE kind = 'deposit' AND key IS NOT NULL
    AND regexp_full_match(value, '[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})')
)
SELECT key, _partition, _offset, timestamp, latest_before FROM deposits WHERE timestamp < latest_before
