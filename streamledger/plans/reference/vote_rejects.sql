-- Every vote record that is not a valid vote, with the first reason that applies.
WITH r AS (SELECT DISTINCT ON (_partition, _offset) * FROM vote_lines),
v AS (SELECT *, string_split(lower(value), ',') AS f FROM r)
SELECT _partition, _offset, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT contains(value, ',') THEN 'no_comma'
            WHEN len(list_filter(f[2:], lambda x: x <> '')) = 0 THEN 'missing_colour'
            ELSE 'colour_not_allowed' END AS reason
FROM v
WHERE value IS NULL OR NOT contains(value, ',') OR f[2] NOT IN ('red', 'blue', 'green')
