-- Status after every deposit, per key in (_partition, _offset) order.
WITH records AS (SELECT DISTINCT ON (_partition, _offset) * FROM money_transactions),
deposits AS (
  SELECT key, _partition, _offset, value, timestamp,
         CASE WHEN contains(value, '.') THEN length(value) - strpos(value, '.') ELSE 0 END AS scale
  FROM records
  WHERE kind = 'deposit' AND key IS NOT NULL
    AND regexp_full_match(value, '[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})')
),
running AS (
  SELECT key, _partition, _offset,
         CAST(sum(CAST(value AS DECIMAL(38,18))) OVER w AS VARCHAR) AS total,
         count(*) OVER w AS n, max(timestamp) OVER w AS ts, greatest(1, max(scale) OVER w) AS scale
  FROM deposits
  WINDOW w AS (PARTITION BY key ORDER BY _partition, _offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT key, _partition, _offset, substr(total, 1, length(total) - (18 - scale)) AS balance,
       CAST(n AS INTEGER) AS number_of_deposits,
       greatest(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_transaction_timestamp
FROM running
