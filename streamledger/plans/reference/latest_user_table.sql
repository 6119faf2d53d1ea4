-- Latest record per user key by offset; tombstones (null id) delete the user.
SELECT key, id, name, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY _offset DESC) AS rn
  FROM (SELECT DISTINCT ON (_partition, _offset) * FROM user_log) WHERE key IS NOT NULL
) WHERE rn = 1 AND id IS NOT NULL
