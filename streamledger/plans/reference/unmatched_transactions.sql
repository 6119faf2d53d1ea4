-- Transactions without a live user, with the original user id and whether the user was deleted.
WITH latest AS (
  SELECT key, id IS NULL AS deleted FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY _offset DESC) AS rn
    FROM (SELECT DISTINCT ON (_partition, _offset) * FROM user_log) WHERE key IS NOT NULL
  ) WHERE rn = 1
),
t AS (SELECT DISTINCT ON (_partition, _offset) * FROM user_transactions)
SELECT t._partition, t._offset, t.id AS transaction_id, t.user_id, t.transaction_ts,
       CASE WHEN l.key IS NULL THEN 'unknown_user' ELSE 'deleted_user' END AS reason
FROM t LEFT JOIN latest l ON t.user_id = l.key
WHERE l.key IS NULL OR l.deleted
