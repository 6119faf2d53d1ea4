-- Account status per customer with a deposit: exact sum printed at the largest scale (at least 1),
-- number of deposits, greatest deposit timestamp not before the epoch.
WITH records AS (SELECT DISTINCT ON (_partition, _offset) * FROM money_transactions),
deposits AS (
  SELECT key, value, timestamp,
         CASE WHEN contains(value, '.') THEN length(value) - strpos(value, '.') ELSE 0 END AS scale
  FROM records
  WHERE kind = 'deposit' AND key IS NOT NULL
    AND regexp_full_match(value, '[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})')
),
sums AS (
  SELECT key, CAST(sum(CAST(value AS DECIMAL(38,18))) AS VARCHAR) AS total, count(*) AS n,
         max(timestamp) AS ts, greatest(1, max(scale)) AS scale
  FROM deposits GROUP BY key
)
SELECT key, substr(total, 1, length(total) - (18 - scale)) AS balance,
       CAST(n AS INTEGER) AS number_of_deposits,
       greatest(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_transaction_timestamp
FROM sums
