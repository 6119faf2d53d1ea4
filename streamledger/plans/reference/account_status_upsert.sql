-- The whole status table after merging the deposits: new statuses for customers with deposits
-- (and a valid stored balance), stored rows for everyone else.
WITH records AS (SELECT DISTINCT ON (_partition, _offset) * FROM money_transactions),
deposits AS (
  SELECT key, CAST(value AS DECIMAL(38,18)) AS amount, 1 AS n, timestamp AS ts,
         CASE WHEN contains(value, '.') THEN length(value) - strpos(value, '.') ELSE 0 END AS scale,
         1 AS dep, 0 AS bad, NULL AS s_balance, NULL AS s_n, NULL AS s_ts
  FROM records
  WHERE kind = 'deposit' AND key IS NOT NULL
    AND regexp_full_match(value, '[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})')
),
opening AS (
  SELECT customer AS key, balance, number_of_deposits AS n, last_transaction_timestamp AS ts,
         regexp_full_match(balance, '[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})') AS ok
  FROM account_status
),
all_rows AS (
  SELECT * FROM deposits
  UNION ALL
  SELECT key, CASE WHEN ok THEN TRY_CAST(balance AS DECIMAL(38,18)) END, n, ts,
         CASE WHEN ok THEN (CASE WHEN contains(balance, '.') THEN length(balance) - strpos(balance, '.') ELSE 0 END) END,
         0, CASE WHEN ok THEN 0 ELSE 1 END, balance, n, ts
  FROM opening
),
sums AS (
  SELECT key, CAST(sum(amount) AS VARCHAR) AS total, sum(n) AS n, max(ts) AS ts,
         greatest(1, max(scale)) AS scale, max(dep) AS dep, max(bad) AS bad,
         max(s_balance) AS s_balance, max(s_n) AS s_n, max(s_ts) AS s_ts
  FROM all_rows GROUP BY key
)
SELECT key AS customer,
       CASE WHEN dep = 1 AND bad = 0 THEN substr(total, 1, length(total) - (18 - scale)) ELSE s_balance END AS balance,
       CAST(CASE WHEN dep = 1 AND bad = 0 THEN n ELSE s_n END AS INTEGER) AS number_of_deposits,
       CASE WHEN dep = 1 AND bad = 0 THEN greatest(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') ELSE s_ts END
         AS last_transaction_timestamp
FROM sums
