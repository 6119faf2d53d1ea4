-- Keys whose records lie in more than one partition.
SELECT 'money_transactions' AS log, CAST(key AS VARCHAR) AS key, CAST(count(DISTINCT _partition) AS INTEGER) AS partitions
FROM money_transactions WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT _partition) > 1
UNION ALL
SELECT 'user_log' AS log, CAST(key AS VARCHAR) AS key, CAST(count(DISTINCT _partition) AS INTEGER) AS partitions
FROM user_log WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT _partition) > 1
UNION ALL
SELECT 'user_transactions' AS log, CAST(key AS VARCHAR) AS key, CAST(count(DISTINCT _partition) AS INTEGER) AS partitions
FROM user_transactions WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT _partition) > 1
