-- Transactions whose user version at arrival exists and is not a tombstone.
WITH u AS (SELECT DISTINCT ON (_partition, _offset) * FROM user_log WHERE key IS NOT NULL),
t AS (SELECT DISTINCT ON (_partition, _offset) * FROM user_transactions),
versions AS (
  SELECT t._partition, t._offset,
         arg_max({'id': u.id, 'name': u.name, 'last_updated': u.last_updated},
                 CAST(epoch_us(u._ts) AS HUGEINT) * 100000000 + u._offset) AS v
  FROM t JOIN u ON u.key = t.user_id AND u._ts <= t._ts
  GROUP BY t._partition, t._offset
)
SELECT t._partition, t._offset, t.id AS transaction_id, v.v.id AS user_id, v.v.name AS user_name,
       t.transaction_value, t.transaction_ts, v.v.last_updated AS last_updated
FROM t JOIN versions v ON t._partition = v._partition AND t._offset = v._offset
WHERE v.v.id IS NOT NULL
