-- After each valid vote, the count of its colour and of the user's previous colour if different.
WITH r AS (SELECT DISTINCT ON (_partition, _offset) * FROM vote_lines),
v AS (SELECT _partition, _offset, _ts, string_split(lower(value), ',') AS f FROM r WHERE contains(value, ',')),
c AS (SELECT _partition, _offset, _ts, f[1] AS user, f[2] AS colour FROM v WHERE f[2] IN ('red', 'blue', 'green')),
p AS (SELECT *, lag(colour) OVER (PARTITION BY user ORDER BY _ts, _partition, _offset) AS previous FROM c),
d AS (
  SELECT _partition, _offset, _ts, colour, 1 AS w FROM p
  UNION ALL
  SELECT _partition, _offset, _ts, previous, -1 FROM p WHERE previous IS NOT NULL
),
n AS (SELECT _partition, _offset, _ts, colour, sum(w) AS w FROM d GROUP BY ALL)
SELECT _partition, _offset, colour,
       CAST(sum(w) OVER (PARTITION BY colour ORDER BY _ts, _partition, _offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM n
