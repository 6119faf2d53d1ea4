-- +1 for each valid vote's colour, -1 for the user's previous colour when there is one.
WITH r AS (SELECT DISTINCT ON (_partition, _offset) * FROM vote_lines),
v AS (SELECT _partition, _offset, _ts, string_split(lower(value), ',') AS f FROM r WHERE contains(value, ',')),
c AS (SELECT _partition, _offset, _ts, f[1] AS user, f[2] AS colour FROM v WHERE f[2] IN ('red', 'blue', 'green')),
p AS (SELECT *, lag(colour) OVER (PARTITION BY user ORDER BY _ts, _partition, _offset) AS previous FROM c)
SELECT _partition, _offset, colour, 1 AS weight FROM p
UNION ALL
SELECT _partition, _offset, previous AS colour, -1 AS weight FROM p WHERE previous IS NOT NULL
