-- Users per colour of their latest valid vote; every colour ever voted appears, possibly with 0.
WITH r AS (SELECT DISTINCT ON (_partition, _offset) * FROM vote_lines),
v AS (SELECT _partition, _offset, _ts, string_split(lower(value), ',') AS f FROM r WHERE contains(value, ',')),
c AS (SELECT _partition, _offset, _ts, f[1] AS user, f[2] AS colour FROM v WHERE f[2] IN ('red', 'blue', 'green')),
l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user ORDER BY _ts DESC, _partition DESC, _offset DESC) AS rn FROM c
) WHERE rn = 1)
SELECT k.colour, count(l.user) AS count FROM (SELECT DISTINCT colour FROM c) k LEFT JOIN l USING (colour) GROUP BY k.colour
