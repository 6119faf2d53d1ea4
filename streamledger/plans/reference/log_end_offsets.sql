-- Per log and partition: first, last and next offset, distinct records, last append time.
WITH o AS (
  SELECT 'money_transactions' AS log, _partition, count(*) AS n, count(DISTINCT m) AS variants, max(_ts) AS max_ts, _offset
  FROM money_transactions m GROUP BY _partition, _offset
  UNION ALL
  SELECT 'text_lines' AS log, _partition, count(*) AS n, count(DISTINCT m) AS variants, max(_ts) AS max_ts, _offset
  FROM text_lines m GROUP BY _partition, _offset
  UNION ALL
  SELECT 'vote_lines' AS log, _partition, count(*) AS n, count(DISTINCT m) AS variants, max(_ts) AS max_ts, _offset
  FROM vote_lines m GROUP BY _partition, _offset
  UNION ALL
  SELECT 'user_log' AS log, _partition, count(*) AS n, count(DISTINCT m) AS variants, max(_ts) AS max_ts, _offset
  FROM user_log m GROUP BY _partition, _offset
  UNION ALL
  SELECT 'user_transactions' AS log, _partition, count(*) AS n, count(DISTINCT m) AS variants, max(_ts) AS max_ts, _offset
  FROM user_transactions m GROUP BY _partition, _offset
  UNION ALL
  SELECT 'topic_records/' || topic AS log, _partition, count(*) AS n, count(DISTINCT m) AS variants, max(_ts) AS max_ts, _offset
  FROM topic_records m GROUP BY topic, _partition, _offset
)
SELECT log, _partition, min(_offset) AS first_offset, max(_offset) AS last_offset, max(_offset) + 1 AS end_offset,
       count(*) AS records, max(max_ts) AS max_ts
FROM o GROUP BY log, _partition
