-- Transactions joined to the current users; misses dropped.
WITH users AS (
  SELECT key, id, name, last_updated FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY _offset DESC) AS rn
    FROM (SELECT DISTINCT ON (_partition, _offset) * FROM user_log) WHERE key IS NOT NULL
  ) WHERE rn = 1 AND id IS NOT NULL
),
t AS (SELECT DISTINCT ON (_partition, _offset) * FROM user_transactions)
SELECT t._partition, t._offset, t.id AS transaction_id, u.id AS user_id, u.name AS user_name,
       t.transaction_value, t.transaction_ts, u.last_updated
FROM t JOIN users u ON t.user_id = u.key
