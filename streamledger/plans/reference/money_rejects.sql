-- Deposit records the balance job cannot apply.
SELECT _partition, _offset, key, value, kind,
       CASE WHEN key IS NULL THEN 'null_key' ELSE 'bad_amount' END AS reason
FROM (SELECT DISTINCT ON (_partition, _offset) * FROM money_transactions)
WHERE kind = 'deposit'
  AND (key IS NULL OR NOT coalesce(regexp_full_match(value, '[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})'), false))
