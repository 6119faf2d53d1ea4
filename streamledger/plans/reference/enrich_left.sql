-- Every transaction once; a miss gets user 0, 'No User' and 12.345 s after the epoch.
WITH users AS (
  SELECT key, id, name, last_updated FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY _offset DESC) AS rn
    FROM (SELECT DISTINCT ON (_partition, _offset) * FROM user_log) WHERE key IS NOT NULL
  ) WHERE rn = 1 AND id IS NOT NULL
),
t AS (SELECT DISTINCT ON (_partition, _offset) * FROM user_transactions)
SELECT t._partition, t._offset, t.id AS transaction_id,
       CASE WHEN u.key IS NULL THEN 0 ELSE u.id END AS user_id,
       CASE WHEN u.key IS NULL THEN 'No User' ELSE u.name END AS user_name,
       t.transaction_value, t.transaction_ts,
       CASE WHEN u.key IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:12.345+00' ELSE u.last_updated END AS last_updated
FROM t LEFT JOIN users u ON t.user_id = u.key
