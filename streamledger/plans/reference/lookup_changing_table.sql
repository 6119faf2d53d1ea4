-- Each transaction with the user version of greatest (_ts, _offset) at or before its _ts.
WITH u AS (SELECT DISTINCT ON (_partition, _offset) * FROM user_log WHERE key IS NOT NULL),
t AS (SELECT DISTINCT ON (_partition, _offset) * FROM user_transactions),
versions AS (
  SELECT t._partition, t._offset,
         arg_max({'id': u.id, 'name': u.name, 'last_updated': u.last_updated},
                 CAST(epoch_us(u._ts) AS HUGEINT) * 100000000 + u._offset) AS v
  FROM t JOIN u ON u.key = t.user_id AND u._ts <= t._ts
  GROUP BY t._partition, t._offset
)
SELECT t._partition, t._offset, t.id AS transaction_id,
       CASE WHEN v.v.id IS NULL THEN 0 ELSE v.v.id END AS user_id,
       CASE WHEN v.v.id IS NULL THEN 'No User' ELSE v.v.name END AS user_name,
       t.transaction_value, t.transaction_ts,
       CASE WHEN v.v.id IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:12.345+00' ELSE v.v.last_updated END AS last_updated
FROM t LEFT JOIN versions v ON t._partition = v._partition AND t._offset = v._offset
