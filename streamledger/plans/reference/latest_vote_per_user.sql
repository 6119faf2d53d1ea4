-- Each user's last valid vote in log order (_ts, _partition, _offset).
WITH r AS (SELECT DISTINCT ON (_partition, _offset) * FROM vote_lines),
v AS (SELECT _partition, _offset, _ts, string_split(lower(value), ',') AS f FROM r WHERE contains(value, ',')),
c AS (SELECT _partition, _offset, _ts, f[1] AS user, f[2] AS colour FROM v WHERE f[2] IN ('red', 'blue', 'green'))
SELECT user, colour, _partition, _offset, _ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user ORDER BY _ts DESC, _partition DESC, _offset DESC) AS rn FROM c
) WHERE rn = 1
