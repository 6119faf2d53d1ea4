-- Valid votes: second comma-separated field of the lower-cased line is an allowed colour.
WITH r AS (SELECT DISTINCT ON (_partition, _offset) * FROM vote_lines),
v AS (SELECT _partition, _offset, _ts, string_split(lower(value), ',') AS f FROM r WHERE contains(value, ','))
SELECT _partition, _offset, _ts, f[1] AS user, f[2] AS colour FROM v WHERE f[2] IN ('red', 'blue', 'green')
