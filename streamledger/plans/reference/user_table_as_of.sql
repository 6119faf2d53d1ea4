-- latest_user_table over the records appended by the midpoint of the smallest and largest _ts.
WITH cut AS (SELECT (min(epoch_us(_ts)) + max(epoch_us(_ts))) // 2 AS t FROM user_log)
SELECT key, id, name, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY _offset DESC) AS rn
  FROM (SELECT DISTINCT ON (_partition, _offset) * FROM user_log)
  WHERE key IS NOT NULL AND epoch_us(_ts) <= (SELECT t FROM cut)
) WHERE rn = 1 AND id IS NOT NULL
